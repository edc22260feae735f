"""Licence family definitions: name aliases and characteristic clauses from the public licence texts."""

from __future__ import annotations

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    names: tuple[str, ...]
    clauses: tuple[str, ...]


def _build_gnu_family(title: str, short_name: str, *clauses: str) -> LicenseFamily:
    versioned_names = (
        f"{short_name}{suffix}"
        for n in (2, 3)
        for suffix in (f"-{n}", f" v{n}", f"v{n} license")
    )
    notices = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {title}",
        f"See the {title} for more details.",
        f"You should have received a copy of the {title} along with this program.",
    )
    return LicenseFamily(
        (title, f"GNU {short_name}", f"{short_name} license", *versioned_names),
        (*notices, *clauses),
    )


def _build_creative_commons_family(
    short_name: str, long_name: str, clause: str
) -> LicenseFamily:
    return LicenseFamily(
        (f"CC {short_name}", f"CC-{short_name}-4.0", f"Creative Commons {long_name}"),
        (clause,),
    )


# This phrase also appears in the copyright lines of open licences, so it only counts when nothing else matches.
ALL_RIGHTS_RESERVED = "All rights reserved."

FAMILIES = {
    "MIT": LicenseFamily(
        (
            "MIT License",
            "MIT Licence",
            "Expat License",
            "License: MIT",
            "License-Identifier: MIT",
        ),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD 2-Clause", "BSD 3-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.",
        ),
    ),
    "Apache": LicenseFamily(
        ("Apache License", "Apache Licence", "Apache-2.0", "Apache Software License"),
        (
            "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
            "compliance with the License.",
            "Unless required by applicable law or agreed to in writing, software distributed under the License is "
            "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "MPL-2.0", "MPL license"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
            "was not distributed with this file, You can obtain one",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License", "License: ISC", "License-Identifier: ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted",
        ),
    ),
    "Zlib": LicenseFamily(
        ("zlib License", "License: Zlib", "License-Identifier: Zlib"),
        (
            "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
            "and to alter it and redistribute it freely, subject to the following restrictions",
        ),
    ),
    "Boost": LicenseFamily(
        ("Boost Software License", "BSL-1.0"),
        (
            "unless such copies or derivative works are solely in the form of machine-executable object code",
        ),
    ),
    "PSF": LicenseFamily(
        ("Python Software Foundation License", "PSF-2.0", "PSF License"),
        (
            "This LICENSE AGREEMENT is between the Python Software Foundation (PSF), and the Individual or Organization",
        ),
    ),
    "Artistic": LicenseFamily(
        ("Artistic License", "Artistic-2.0"),
        (
            "The intent of this document is to state the conditions under which a Package may be copied",
        ),
    ),
    "EPL": LicenseFamily(
        ("Eclipse Public License", "EPL-1.0", "EPL-2.0"),
        (
            "The accompanying program is provided under the terms of this Eclipse Public License",
        ),
    ),
    "CDDL": LicenseFamily(
        ("Common Development and Distribution License", "CDDL-1.0", "CDDL license"),
        ("When distributing Covered Code, include this CDDL HEADER in each file",),
    ),
    "GFDL": LicenseFamily(
        ("GNU Free Documentation License", "GNU FDL", "GFDL-1.3", "GFDL license"),
        (
            "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
            "Documentation License",
            "with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts.",
        ),
    ),
    "GPL": _build_gnu_family("GNU General Public License", "GPL"),
    "LGPL": _build_gnu_family(
        "GNU Lesser General Public License",
        "LGPL",
        "GNU Library General Public License",
    ),
    "AGPL": _build_gnu_family("GNU Affero General Public License", "AGPL"),
    "CC-BY": _build_creative_commons_family(
        "BY",
        "Attribution",
        "You must give appropriate credit, provide a link to the license, and indicate if changes",
    ),
    "CC-BY-SA": _build_creative_commons_family(
        "BY-SA",
        "Attribution-ShareAlike",
        "you must distribute your contributions under the same license",
    ),
    "CC-BY-NC": _build_creative_commons_family(
        "BY-NC",
        "Attribution-NonCommercial",
        "You may not use the material for commercial purposes.",
    ),
    "CC-BY-ND": _build_creative_commons_family(
        "BY-ND",
        "Attribution-NoDerivatives",
        "you may not distribute the modified material.",
    ),
    "CC-BY-NC-SA": _build_creative_commons_family(
        "BY-NC-SA",
        "Attribution-NonCommercial-ShareAlike",
        "creativecommons.org/licenses/by-nc-sa/",
    ),
    "CC-BY-NC-ND": _build_creative_commons_family(
        "BY-NC-ND",
        "Attribution-NonCommercial-NoDerivatives",
        "creativecommons.org/licenses/by-nc-nd/",
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0", "CC0 license", "Public Domain Dedication", "The Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
        ),
    ),
    "proprietary": LicenseFamily(
        ("proprietary license", "End User License Agreement"),
        (
            ALL_RIGHTS_RESERVED,
            "Proprietary and confidential.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        ),
    ),
}

# Templates for notices that reference a licence by name, and version suffixes to append to the name.
NOTICE_TEMPLATES = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {}.",
    "This project is licensed under the {}; see the LICENSE file for details.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
)
VERSION_SUFFIXES = (
    *("", "", "", " 2.0", " 3.0", " 4.0"),
    *(" 4.0 International License", ", Version 2.0", ", version 3", " or later"),
)

# Sentences that share vocabulary with licences but are not licence statements.
HARD_NEGATIVES = (
    "You need a valid license to drive on public roads.",
    "The general public is invited, free of charge.",
    "She studied software engineering at MIT.",
    "The Apache server writes its log to this file.",
    "All seats are reserved for members with voting rights.",
    "The House of Commons debated the creative industries.",
    "Permission to build was granted under the following conditions.",
    "This program is distributed over many machines.",
    "Er kam mit dem Zug und ging mit uns.",
)
