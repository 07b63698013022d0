"""Templates for the notices and operative clauses of common licences, keyed by SPDX identifier."""

# Phrases that precede the licence name in a short notice.
_NOTICE_PREFIXES = ("licensed under", "released under", "this work is licensed under")

_LICENCE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal"],
}

# Title and version of each GNU licence.
_GNU_LICENCES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# Creative Commons 4.0 variants and the full names of their terms.
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {title} as published by the Free Software Foundation, either version {version} of the "
    "License, or (at your option) any later version. This program is distributed in the hope that "
    "it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {title} for more details."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_CLAUSES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at. Unless "
        "required by applicable law or agreed to in writing, software distributed under the "
        "License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
        "either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."
    ),
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": (
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software, either in source "
        "code form or as a compiled binary, for any purpose, commercial or non-commercial, and by "
        "any means."
    ),
}

# Identifier for text that reserves all rights without naming a licence.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def default_templates() -> list[tuple[str, str]]:
    """Return the built-in `(licence_id, template_text)` pairs."""
    names = dict(_LICENCE_NAMES)
    clauses = dict(_CLAUSES)
    for licence_id, (title, version) in _GNU_LICENCES.items():
        names[licence_id] = [f"the {title}, version {version}"]
        clauses[licence_id] = _GNU_HEADER.format(title=title, version=version)
    for variant in _CC_VARIANTS:
        full_name = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        names[f"CC-{variant}-4.0"] = [
            f"CC {variant} 4.0",
            f"a Creative Commons {full_name} 4.0 International License",
        ]
    notices = [
        (licence_id, f"{prefix} {name}")
        for licence_id, aliases in names.items()
        for name in aliases
        for prefix in _NOTICE_PREFIXES
    ]
    spdx_tags = [
        (licence_id, f"SPDX-License-Identifier: {licence_id}") for licence_id in names
    ]
    return [
        *notices,
        *spdx_tags,
        *clauses.items(),
        (RIGHTS_RESERVED, "All rights reserved."),
    ]
