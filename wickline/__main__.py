from wickline.cli import main

main()
