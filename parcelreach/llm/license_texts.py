"""Templates and phrases for detecting common licenses. Matching ignores case and punctuation."""

# License names mapped to labels. Every mention of these is reported.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Labels for statements that grant no rights. These often appear in the copyright header of an open-source license.
RESTRICTIVE_TERMS = ("proprietary",)

_GNU_NOTICE = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
    {name} as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
    version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
    implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""
_GNU_LICENSES = {
    "gpl": ("program", "General Public License", "29 June 2007"),
    "lgpl": ("library", "Lesser General Public License", "29 June 2007"),
    "agpl": ("program", "Affero General Public License", "19 November 2007"),
}
_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "nc": "NonCommercial",
    "nd": "NoDerivatives",
    "sa": "ShareAlike",
}
_CREATIVE_COMMONS_LICENSES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")

# Maps each label to the license's published grant or standard notice, plus its common short-form notices.
TEMPLATES = {
    "mit": (
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
        "under the MIT License",
        "under the terms of the MIT License",
        "SPDX-License-Identifier: MIT",
    ),
    "apache": (
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
        for the specific language governing permissions and limitations under the License.""",
        """Apache License, Version 2.0, January 2004, http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE,
        REPRODUCTION, AND DISTRIBUTION. 1. Definitions. "License" shall mean the terms and conditions for use,
        reproduction, and distribution as defined by Sections 1 through 9 of this document.""",
        "under the Apache License",
        "under the terms of the Apache License",
        "under the Apache 2.0 License",
        "SPDX-License-Identifier: Apache",
    ),
    "bsd": (
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met""",
        "Use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD",
    ),
    "isc": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        "SPDX-License-Identifier: ISC",
    ),
    "mpl": (
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
        "The contents of this file are subject to the Mozilla Public License",
        "SPDX-License-Identifier: MPL",
    ),
    "zlib": (
        """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
        held liable for any damages arising from the use of this software. Permission is granted to anyone to use this
        software for any purpose, including commercial applications, and to alter it and redistribute it freely,
        subject to the following restrictions""",
        "SPDX-License-Identifier: Zlib",
    ),
    "unlicense": (
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
        "SPDX-License-Identifier: Unlicense",
    ),
    "boost": (
        """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software
        and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute,
        execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties
        to whom the Software is furnished to do so, all subject to the following""",
        "under the Boost Software License",
        "SPDX-License-Identifier: BSL-1.0",
    ),
    "psf": (
        """PSF hereby grants Licensee a nonexclusive, royalty-free, world-wide license to reproduce, analyze, test,
        perform and/or display publicly, prepare derivative works, distribute, and otherwise use Python alone or in any
        derivative version, provided, however, that PSF's License Agreement and PSF's notice of copyright""",
        "SPDX-License-Identifier: PSF",
    ),
    "artistic": (
        """The intent of this document is to state the conditions under which a Package may be copied, such that the
        Copyright Holder maintains some semblance of artistic control over the development of the package""",
        "under the same terms as Perl itself",
        "SPDX-License-Identifier: Artistic",
    ),
    "gfdl": (
        """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free
        Documentation License, Version 1.3 or any later version published by the Free Software Foundation""",
        "under the GNU Free Documentation License",
        "SPDX-License-Identifier: GFDL",
    ),
    "epl": (
        "under the terms of the Eclipse Public License",
        "SPDX-License-Identifier: EPL",
    ),
    "cddl": (
        "the terms of the Common Development and Distribution License",
        "SPDX-License-Identifier: CDDL",
    ),
    "ofl": ("under the SIL Open Font License", "SPDX-License-Identifier: OFL"),
    "cc0": (
        "has waived all copyright and related or neighboring rights",
        "CC0 1.0 Universal",
    ),
    "proprietary": ("All rights reserved",),
    **{
        label: (
            _GNU_NOTICE.format(work=work, name=name),
            f"under the GNU {name}",
            f"under the terms of the GNU {name}",
            f"GNU {name} Version 3, {date}",
            f"SPDX-License-Identifier: {label}",
        )
        for label, (work, name, date) in _GNU_LICENSES.items()
    },
    **{
        f"cc-{terms}": (
            f"CC {terms} 4.0",
            f"Creative Commons {' '.join(_CREATIVE_COMMONS_TERMS[term] for term in terms.split('-'))} 4.0 International",
        )
        for terms in _CREATIVE_COMMONS_LICENSES
    },
}
