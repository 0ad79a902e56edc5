"""Templates for well-known licenses: published short texts, notices and one-line statements."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    """The SPDX identifier, if one exists."""
    name: str
    """Distinguishes this template from others for the same license."""
    text: str


# Standard license texts and header notices.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""
_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {title}
as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

# Titles and versions of the GNU licenses.
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
# Creative Commons terms and the six licenses that combine them.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
# Prefixes for one-line license statements.
_NOTICE_PREFIXES = [
    "licensed under",
    "released under",
    "distributed under",
    "available under",
]


def get_builtin_templates() -> list[LicenseTemplate]:
    templates = [
        LicenseTemplate("MIT", "text", _MIT),
        LicenseTemplate("ISC", "text", _ISC),
        LicenseTemplate("BSD-2-Clause", "text", _BSD_TWO_CLAUSES),
        LicenseTemplate(
            "BSD-3-Clause", "text", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"
        ),
        LicenseTemplate("Unlicense", "text", _UNLICENSE),
        LicenseTemplate("Apache-2.0", "notice", _APACHE),
        LicenseTemplate("MPL-2.0", "notice", _MOZILLA),
        LicenseTemplate("All-Rights-Reserved", "notice", "All rights reserved"),
    ]
    titles = [
        ("MIT", "the MIT License"),
        ("ISC", "the ISC License"),
        ("BSD-2-Clause", "the BSD 2-Clause License"),
        ("BSD-3-Clause", "the BSD 3-Clause License"),
        ("Apache-2.0", "the Apache License, Version 2.0"),
        ("Apache-2.0", "the Apache License 2.0"),
        ("MPL-2.0", "the Mozilla Public License 2.0"),
        ("CC0-1.0", "CC0 1.0"),
    ]
    for name, (title, version) in _GNU_LICENSES.items():
        templates.append(
            LicenseTemplate(name, "notice", _GNU.format(title=title, version=version))
        )
        titles.append((name, f"the {title}, version {version}"))
    for terms in _CC_LICENSES:
        full_name = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        titles.append((f"CC-{terms}-4.0", f"CC {terms} 4.0"))
        titles.append((f"CC-{terms}-4.0", f"a Creative Commons {full_name} 4.0"))
    lines = [
        (name, f"{prefix} {title}")
        for name, title in titles
        for prefix in _NOTICE_PREFIXES
    ]
    lines += [(name, f"SPDX-License-Identifier: {name}") for name in dict(titles)]
    return templates + [LicenseTemplate(name, line, line) for name, line in lines]
