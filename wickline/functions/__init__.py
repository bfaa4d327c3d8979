"""Column expressions and the few numeric routines that run inside tasks."""
