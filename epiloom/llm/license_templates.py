"""Text templates and name patterns for detecting common licences, keyed by SPDX identifier."""

from __future__ import annotations

PROPRIETARY = "LicenseRef-Proprietary"

# Creative Commons variants, mapping each abbreviation to its full name.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Names used for each licence in licence notices.
_LICENSE_NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("GNU Affero General Public License, version 3",),
    "MPL-2.0": ("Mozilla Public License, version 2.0",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    **{
        f"CC-{abbreviation}-4.0": (
            f"CC {abbreviation} 4.0",
            f"Creative Commons {full_name} 4.0 International License",
        )
        for abbreviation, full_name in _CREATIVE_COMMONS_VARIANTS.items()
    },
}
_NOTICE_FORMATS = (
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under {}",
    "This file is distributed under the terms of the {}",
)

# Standard licence texts and file headers.
_MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
_ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_APACHE_TEXT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""
_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""
_NO_ENDORSEMENT_CLAUSE = """ Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_GNU_TEXT = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}
Public License as published by the Free Software Foundation, either version {1} of the License, or (at your option)
any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License
for more details."""
_MPL_TEXT = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# Titles that identify the full texts of the longer licences.
_LICENSE_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "CC0-1.0": "CC0 1.0 Universal",
}


def _build_version_pattern(name: str, version: str) -> str:
    return rf"\b(?:{name})\b\D{{0,100}}{version}(?:\.0)?(?![.\d])"


_GPL_PATTERN = "(?<!lesser )(?<!library )(?<!affero )general public|gpl"

# Regex for each licence's name, matched against a passage's lowercased, space-joined words.
# A template that mentions its licence only matches passages that also do: "version 2.0" alone is not enough.
LICENSE_NAME_PATTERNS = {
    **{
        spdx_id: rf"\b(?:{spdx_id.lower()} licen[sc]e|(?:identifier|licen[sc]e|under|under the) {spdx_id.lower()})\b"
        for spdx_id in ("MIT", "ISC")
    },
    "Apache-2.0": _build_version_pattern("apache", "2"),
    "BSD-2-Clause": "bsd 2 clause|2 clause bsd|simplified bsd",
    "BSD-3-Clause": "bsd 3 clause|3 clause bsd|new bsd",
    "GPL-2.0": _build_version_pattern(_GPL_PATTERN, "2"),
    "GPL-3.0": _build_version_pattern(_GPL_PATTERN, "3"),
    "LGPL-2.1": _build_version_pattern("lesser general public|lgpl", r"2\.1"),
    "LGPL-3.0": _build_version_pattern("lesser general public|lgpl", "3"),
    "AGPL-3.0": _build_version_pattern("affero general public|agpl", "3"),
    "MPL-2.0": _build_version_pattern("mozilla public|mpl", "2"),
    "CC0-1.0": r"\bcc 0\b",
    **{
        f"CC-{abbreviation}-4.0": rf"\b(?:cc {abbreviation}|commons {full_name}) 4\.0".lower().replace(
            "-", " "
        )
        for abbreviation, full_name in _CREATIVE_COMMONS_VARIANTS.items()
    },
    "Unlicense": "unencumbered",
    PROPRIETARY: "rights reserved|proprietary",
}

# (SPDX identifier, template text) pairs. A licence can have several templates.
TEMPLATES = (
    *(
        (spdx_id, notice.format(name))
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for notice in _NOTICE_FORMATS
    ),
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in _LICENSE_NAMES),
    *_LICENSE_TITLES.items(),
    ("MIT", _MIT_TEXT),
    ("ISC", _ISC_TEXT),
    ("Apache-2.0", _APACHE_TEXT),
    ("BSD-2-Clause", _BSD_TEXT),
    ("BSD-3-Clause", _BSD_TEXT + _NO_ENDORSEMENT_CLAUSE),
    ("GPL-2.0", _GNU_TEXT.format("General", "2")),
    ("GPL-3.0", _GNU_TEXT.format("General", "3")),
    ("LGPL-2.1", _GNU_TEXT.format("Lesser General", "2.1")),
    ("LGPL-3.0", _GNU_TEXT.format("Lesser General", "3")),
    ("AGPL-3.0", _GNU_TEXT.format("Affero General", "3")),
    ("MPL-2.0", _MPL_TEXT),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (PROPRIETARY, "All rights reserved."),
    (PROPRIETARY, "Copyright (c). All rights reserved. Proprietary and confidential."),
)
