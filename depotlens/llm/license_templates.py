"""Built-in license templates: the names, standard notices, SPDX tags and full texts used to declare a license.

Licenses share most of their wording, so each template has an *identifier*: a regex for the name and version, or for
the clause, that distinguishes its license. It is matched against lowercased text, and a space in the pattern matches
any run of non-word characters.
"""

import re
from collections.abc import Iterator
from importlib.resources import files

# The SPDX value for a license that is present but was not identified.
UNIDENTIFIED = "NOASSERTION"
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
_SPDX_TAG = "SPDX-License-Identifier:"


def _short_notices(*names: str) -> list[str]:
    return [
        f"{verb} under the {name}"
        for name in names
        for verb in ("Licensed", "Released")
    ]


def _gnu_notice(name: str, abbreviation: str, version: str) -> list[str]:
    return [
        *_short_notices(f"{name}, version {version}", f"{abbreviation}v{version}"),
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
        f"published by the Free Software Foundation, either version {version} of the License, or (at your option) "
        "any later version.",
    ]


def _creative_commons_notices(code: str, name: str) -> list[str]:
    return [
        f"Licensed under CC {code} 4.0",
        *_short_notices(f"Creative Commons {name} 4.0 International License"),
    ]


def _version_pattern(name: str, version: str) -> str:
    """Build a regex that matches ``name`` when the first number after it is ``version``."""
    return rf"\b({name})\D{{0,120}}{re.escape(version)}(\.0)?(?!\.?[0-9])"


def _exclusion_pattern(clause: str) -> str:
    return rf"\A(?!(?s:.*){clause})(?s:.*)"


_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

TEMPLATES = {
    "AGPL-3.0": _gnu_notice("GNU Affero General Public License", "AGPL", "3"),
    "Apache-2.0": [
        *_short_notices("Apache License, Version 2.0"),
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ],
    "BSD-2-Clause": [*_short_notices("BSD 2-Clause License"), _BSD_GRANT],
    "BSD-3-Clause": [
        *_short_notices("BSD 3-Clause License"),
        f"{_BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ],
    "CC-BY-4.0": _creative_commons_notices("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_notices("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-SA-4.0": _creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": _short_notices("CC0 1.0 Universal Public Domain Dedication"),
    "GPL-2.0": _gnu_notice("GNU General Public License", "GPL", "2"),
    "GPL-3.0": _gnu_notice("GNU General Public License", "GPL", "3"),
    "ISC": [
        *_short_notices("ISC License"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": _gnu_notice("GNU Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": _gnu_notice("GNU Lesser General Public License", "LGPL", "3"),
    ALL_RIGHTS_RESERVED: ["All rights reserved."],
    "MIT": [
        *_short_notices("MIT License"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ],
    "MPL-1.1": [
        *_short_notices("Mozilla Public License, version 1.1"),
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not '
        "use this file except in compliance with the License. You may obtain a copy of the License at "
        "https://www.mozilla.org/MPL/",
    ],
    "MPL-2.0": [
        *_short_notices("Mozilla Public License, version 2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

IDENTIFIERS = {
    "AGPL-3.0": _version_pattern("affero general public license|agpl", "3"),
    "Apache-2.0": _version_pattern("apache", "2"),
    "BSD-2-Clause": f"bsd 2 clause|{_exclusion_pattern('(endorse|advertising|patent)')}redistribution and use in source",
    "BSD-3-Clause": f"bsd 3 clause|{_exclusion_pattern('(advertising|patent)')}endorse or promote",
    "CC-BY-4.0": r"(cc by|commons attribution) 4\.0",
    "CC-BY-NC-4.0": r"(cc by nc|commons attribution noncommercial) 4\.0",
    "CC-BY-SA-4.0": r"(cc by sa|commons attribution sharealike) 4\.0",
    "CC0-1.0": "cc0",
    "GPL-2.0": _version_pattern("gnu general public license|gpl", "2"),
    "GPL-3.0": _version_pattern("gnu general public license|gpl", "3"),
    "ISC": r"\bisc licen|with or without fee is hereby granted provided",
    "LGPL-2.1": _version_pattern("lesser general public license|lgpl", "2.1"),
    "LGPL-3.0": _version_pattern("lesser general public license|lgpl", "3"),
    ALL_RIGHTS_RESERVED: "all rights reserved",
    "MIT": r"\bmit licen|to deal in the software without restriction",
    "MPL-1.1": _version_pattern("mozilla public license|mpl", "1.1"),
    "MPL-2.0": _version_pattern("mozilla public license|mpl", "2"),
    "Unlicense": "free and unencumbered software",
}

# Maps each long license to the most similar file in license_texts and a regex for its own title.
FULL_TEXTS = {
    "AGPL-3.0": (
        "GPL-3.0",
        "gnu affero general public license version 3 19 november 2007",
    ),
    "Apache-2.0": ("Apache-2.0", r"apache license version 2\.0 january 2004"),
    "CC0-1.0": ("CC0-1.0", r"cc0 1\.0 universal"),
    "GPL-2.0": ("GPL-2.0", "gnu general public license version 2 june 1991"),
    "GPL-3.0": ("GPL-3.0", "gnu general public license version 3 29 june 2007"),
    "LGPL-2.1": (
        "LGPL-2.1",
        r"gnu lesser general public license version 2\.1 february 1999",
    ),
    "LGPL-3.0": (
        "LGPL-3.0",
        "gnu lesser general public license version 3 29 june 2007",
    ),
    "MPL-1.1": ("MPL-1.1", r"mozilla public license version 1\.1"),
    "MPL-2.0": ("MPL-2.0", r"mozilla public license version 2\.0"),
}

# Detects a license declaration, even if the notice is not similar to any template.
DECLARATION_PATTERN = rf"{_SPDX_TAG.lower()}|licensed\W+under|(released|distributed)\W+under[^.]{{0,80}}licen"


def full_text(name: str) -> str:
    """Read a full license text bundled with the package."""
    return (files(__package__) / "license_texts" / f"{name}.txt").read_text("utf-8")


def all_templates() -> Iterator[tuple[str, str, str]]:
    """Yield ``(license, text, identifier)`` for every built-in template."""
    for name, texts in TEMPLATES.items():
        yield from ((name, text, IDENTIFIERS[name]) for text in texts)
        # Reject longer IDs such as MIT-0 and compound SPDX expressions, which denote different license terms.
        exact_id_pattern = (
            rf"{re.escape(name.lower())}(-only|-or-later)?(?![.-]?\w)(?!.*\h(and|or)\h)"
        )
        yield name, f"{_SPDX_TAG} {name}", rf"{_SPDX_TAG.lower()}\h*{exact_id_pattern}"
    for name, (file_stem, title_pattern) in FULL_TEXTS.items():
        yield name, full_text(file_stem), title_pattern
