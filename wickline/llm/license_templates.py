"""Text templates for detecting public licenses. Square brackets mark required key phrases."""

from typing import NamedTuple

# Template kinds: a license family name, an exact license name, or the standard notice text.
MENTION = "mention"
NAME = "name"
NOTICE = "notice"


class LicenseTemplate(NamedTuple):
    """Template text (``wording``) for the license ``label``, with at least one ``[key phrase]``."""

    label: str
    kind: str
    wording: str


_MENTIONS = {
    "apache": "Apache License",
    "cc-by": "CC BY",
    "gpl": "GNU General Public License",
    "mit": "MIT License",
}

# GNU license label -> (name, version).
_GNU_LICENSES = {
    "agpl-3.0": ("GNU Affero General Public License", "3"),
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
}

# Creative Commons license code -> name.
_CREATIVE_COMMONS_LICENSES = {
    "by": "Attribution",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-sa": "Attribution-ShareAlike",
}

_LICENSE_NAMES = {
    "all-rights-reserved": "All rights reserved",
    "apache-2.0": "Apache License, Version 2.0",
    "cc0-1.0": "CC0 1.0",
    "mpl-2.0": "Mozilla Public License, Version 2.0",
    **{
        label: f"{name}, version {version}"
        for label, (name, version) in _GNU_LICENSES.items()
    },
}

# Opening text of each license, or of its standard file header.
_BSD_CLAUSES = """[Redistribution and use in source and binary forms], with or without modification,
    are permitted provided that the following conditions are met: 1. Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    2. [Redistributions in binary form] must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
    terms of the [{}] as published by the Free Software Foundation, either [version {}] of the
    License, or (at your option) any later version."""
_NOTICES = {
    "apache-2.0": """Licensed under the [Apache License, Version 2.0] (the "License"); you may not
        use this file [except in compliance with the License]. You may obtain a copy of the License
        at http://www.apache.org/licenses/LICENSE-2.0""",
    "bsd-2-clause": f"{_BSD_CLAUSES} [This software is provided]",
    "bsd-3-clause": f"""{_BSD_CLAUSES} 3. [Neither the name] of the copyright holder nor the names
        of its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.""",
    "isc": """[Permission to use, copy, modify], and/or distribute this software for any purpose
        [with or without fee is hereby granted, provided that] the above copyright notice and this
        permission notice appear in all copies.""",
    "mit": """[Permission is hereby granted, free of charge], to any person obtaining a copy of this
        software and associated documentation files (the "Software"), [to deal in the Software
        without restriction], including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the [Mozilla Public License,
        v. 2.0]. If a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/""",
    "unlicense": """This is [free and unencumbered software] released [into the public domain].
        Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software""",
    **{
        label: _GNU_HEADER.format(*name_and_version)
        for label, name_and_version in _GNU_LICENSES.items()
    },
}

TEMPLATES = (
    *(
        LicenseTemplate(label, MENTION, f"[{phrase}]")
        for label, phrase in _MENTIONS.items()
    ),
    *(
        LicenseTemplate(label, NAME, f"[{phrase}]")
        for label, phrase in _LICENSE_NAMES.items()
    ),
    *(
        LicenseTemplate(label, NAME, f"[SPDX-License-Identifier: {label}]")
        for label in _NOTICES
    ),
    *(
        LicenseTemplate(f"cc-{code}-{version}", NAME, f"[{phrase} {version}]")
        for code, name in _CREATIVE_COMMONS_LICENSES.items()
        for phrase in (f"CC {code}", f"Creative Commons {name}")
        for version in ("3.0", "4.0")
    ),
    *(LicenseTemplate(label, NOTICE, notice) for label, notice in _NOTICES.items()),
)
