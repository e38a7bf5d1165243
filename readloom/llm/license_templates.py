"""Text templates for detecting common licenses, keyed by SPDX identifier."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Boilerplate shared by several of the standard notices below.
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version. This program is distributed in the hope that it will be useful, but without any warranty; without even
the implied warranty of merchantability or fitness for a particular purpose. See the GNU {name} for more details."""
_GNU_DOCUMENT_NOTICE = """Permission is granted to copy, distribute and/or modify this document under the terms of the
GNU {name}, Version {version} or any later version published by the Free Software Foundation; with no Invariant
Sections, no Front-Cover Texts, and no Back-Cover Texts."""
_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {endorsement} This software is provided by the copyright holders and contributors "as is" and any express
or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""


def _gnu_templates(
    name: str, version: str, date: str, notice: str = _GNU_NOTICE
) -> list[str]:
    return [
        f"Licensed under the GNU {name}, version {version}",
        f"""GNU {name}, Version {version}. Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy
        and distribute verbatim copies of this license document, but changing it is not allowed.""",
        f"GNU {name}, Version {version}, {date}",
        notice.format(name=name, version=version),
    ]


def _creative_commons_templates(code: str, name: str) -> list[str]:
    return [
        f"Licensed under CC {code} 4.0",
        f"Creative Commons {name} 4.0 International Public License",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    ]


def _eclipse_templates(version: str) -> list[str]:
    return [
        f"Eclipse Public License - v {version}",
        f"""This program and the accompanying materials are made available under the terms of the Eclipse Public
        License {version}""",
    ]


# Each license lists its short-form statements, the title of its full text, and finally its official notice.
TEMPLATES = {
    "AGPL-3.0": _gnu_templates(
        "Affero General Public License", "3", "19 November 2007"
    ),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License, Version 2.0, January 2004",
        "Apache License, Version 2.0, January 2004. Terms and conditions for use, reproduction, and distribution",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "as is" basis, without warranties or conditions of any kind, either express or implied. See
        the License for the specific language governing permissions and limitations under the License.""",
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License",
        _BSD_TERMS.format(endorsement=""),
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License",
        _BSD_TERMS.format(endorsement=_BSD_ENDORSEMENT),
    ],
    "BSL-1.0": [
        "Boost Software License - Version 1.0 - August 17th, 2003",
        "Distributed under the Boost Software License, Version 1.0.",
    ],
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": [
        "Dedicated to the public domain under CC0 1.0 Universal",
        "Creative Commons Legal Code. CC0 1.0 Universal",
        """To the extent possible under law, the author has waived all copyright and related or neighboring rights to
        this work.""",
    ],
    "EPL-1.0": _eclipse_templates("1.0"),
    "EPL-2.0": _eclipse_templates("2.0"),
    "GFDL-1.2": _gnu_templates(
        "Free Documentation License", "1.2", "November 2002", _GNU_DOCUMENT_NOTICE
    ),
    "GFDL-1.3": _gnu_templates(
        "Free Documentation License", "1.3", "3 November 2008", _GNU_DOCUMENT_NOTICE
    ),
    "GPL-1.0": _gnu_templates("General Public License", "1", "February 1989"),
    "GPL-2.0": _gnu_templates("General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu_templates("General Public License", "3", "29 June 2007"),
    "ISC": [
        "Licensed under the ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies. The
        software is provided "as is" and the author disclaims all warranties with regard to this software including
        all implied warranties of merchantability and fitness.""",
    ],
    "LGPL-2.0": _gnu_templates("Library General Public License", "2", "June 1991"),
    "LGPL-2.1": _gnu_templates("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": _gnu_templates("Lesser General Public License", "3", "29 June 2007"),
    "MIT": [
        "Licensed under the MIT License",
        "Released under the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software. The Software is provided "as is", without warranty of any kind, express
        or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose
        and noninfringement.""",
    ],
    "MPL-1.1": [
        "Mozilla Public License, Version 1.1",
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may
        not use this file except in compliance with the License.""",
    ],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, Version 2.0",
        "Mozilla Public License, Version 2.0",
        # Without this template, this definition in the full MPL text would match the GNU licenses it mentions.
        """Secondary License means either the GNU General Public License, Version 2.0, the GNU Lesser General Public
        License, Version 2.1, the GNU Affero General Public License, Version 3.0, or any later versions of those
        licenses.""",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ],
    "PSF-2.0": [
        "Python Software Foundation License Version 2",
        """This License Agreement is between the Python Software Foundation ("PSF"), and the Individual or
        Organization ("Licensee") accessing and otherwise using this software ("Python") in source or binary form and
        its associated documentation.""",
    ],
    "Unlicense": [
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means."""
    ],
    "Zlib": [
        "zlib License",
        """Permission is granted to anyone to use this software for any purpose, including commercial applications,
        and to alter it and redistribute it freely, subject to the following restrictions: The origin of this software
        must not be misrepresented; you must not claim that you wrote the original software. Altered source versions
        must be plainly marked as such, and must not be misrepresented as being the original software. This notice may
        not be removed or altered from any source distribution.""",
    ],
    ALL_RIGHTS_RESERVED: ["All rights reserved"],
}
