"""Templates for common license notices, keyed by SPDX identifier.

Includes standard one-line notices and their common variants, the opening sentences of each license's official
notice, distinctive passages from the license texts, and SPDX tags.
"""

_ALL_RIGHTS_RESERVED = {"LicenseRef-All-Rights-Reserved": ("All rights reserved.",)}

# Creative Commons license conditions and their six combinations.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")

_NOTICES = {
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        # Only in BSD-2-Clause does the disclaimer directly follow the second clause.
        "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication",),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions",
    ),
}

# Distinctive passages from the license texts. Licenses not listed here already have one in _NOTICES.
_PASSAGES = {
    "AGPL-3.0": (
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
        "specifically designed to ensure cooperation with the community in the case of network server software.",
    ),
    "Apache-2.0": (
        '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections '
        "1 through 9 of this document.",
    ),
    "BSD-3-Clause": (
        # The end of the third clause, which does not vary with the copyright holder's name.
        "endorse or promote products derived from this software without specific prior written permission. THIS "
        "SOFTWARE IS PROVIDED",
    ),
    "BSL-1.0": (
        "to any person or organization obtaining a copy of the software and accompanying documentation covered by this "
        'license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software',
    ),
    "CC0-1.0": (
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related "
        "Rights (defined below) upon the creator and subsequent owner(s)",
        "has waived all copyright and related or neighboring rights to",
    ),
    "EPL-2.0": ("Eclipse Public License - v 2.0",),
    "GPL-2.0": (
        "This General Public License applies to most of the Free Software Foundation's software and to any other "
        "program whose authors commit to using it. (Some other Free Software Foundation software is covered by",
    ),
    "GPL-3.0": (
        "By contrast, the GNU General Public License is intended to guarantee your freedom to share and change all "
        "versions of a program",
    ),
    "LGPL-2.1": (
        "This license, the Lesser General Public License, applies to some specially designated software "
        "packages--typically libraries--of the Free Software Foundation and other authors who decide to use it.",
    ),
    "LGPL-3.0": (
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of "
        "the GNU General Public License, supplemented by the additional permissions listed below.",
    ),
    "MPL-2.0": (
        '"Covered Software" means Source Code Form to which the initial Contributor has attached the notice in '
        "Exhibit A, the Executable Form of such Source Code Form",
    ),
}

# Common names for each license, as they appear after one of the _NOTICE_PREFIXES.
_LICENSE_ALIASES = {
    "AGPL-3.0": ("AGPLv3", "GNU AGPLv3", "GNU AGPL v3", "AGPL-3.0"),
    "Apache-2.0": ("Apache License 2", "Apache 2.0", "Apache License, Version 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"),
    "BSD-3-Clause": (
        "BSD 3-Clause",
        "3-Clause BSD",
        "New BSD License",
        "Modified BSD License",
    ),
    "BSL-1.0": ("Boost Software License",),
    "CC0-1.0": ("CC0",),
    "EPL-2.0": ("EPL-2.0",),
    "GPL-2.0": ("GPLv2", "GNU GPLv2", "GNU GPL v2", "GPL-2.0"),
    "GPL-3.0": ("GPLv3", "GNU GPLv3", "GNU GPL v3", "GPL-3.0"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("LGPLv2.1", "GNU LGPLv2.1", "LGPL-2.1"),
    "LGPL-3.0": ("LGPLv3", "GNU LGPLv3", "GNU LGPL v3", "LGPL-3.0"),
    "MIT": ("MIT License",),
    "MPL-2.0": (
        "MPL-2.0",
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
    ),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib License",),
}
# Keep these short, so a prefix plus the start of a different name never reaches the containment threshold.
_NOTICE_PREFIXES = (
    "Available under the",
    "Distributed under the",
    "Licensed under the",
    "Published under the",
    "Released under the",
    "terms of the",
)


def _build_cc_notices(variant: str) -> tuple[str, ...]:
    conditions = "-".join(_CC_CONDITIONS[condition] for condition in variant.split("-"))
    return (
        f"Licensed under CC {variant} 4.0.",
        f"under CC {variant} 4.0",
        f"under the CC {variant} 4.0",
        f"under a CC {variant} 4.0",
        f"Creative Commons {conditions} 4.0 International License",
        f"Creative Commons {conditions} 4.0 International Public License",
    )


def _build_templates(license_id: str, notices: tuple[str, ...]) -> tuple[str, ...]:
    alias_notices = (
        f"{prefix} {alias}"
        for alias in _LICENSE_ALIASES.get(license_id, ())
        for prefix in _NOTICE_PREFIXES
    )
    extra_notices = (text for text in alias_notices if f"{text}." not in notices)
    return (
        *notices,
        *extra_notices,
        *_PASSAGES.get(license_id, ()),
        f"SPDX-License-Identifier: {license_id}",
    )


_LICENSES = _NOTICES | {
    f"CC-{variant}-4.0": _build_cc_notices(variant) for variant in _CC_VARIANTS
}

TEMPLATES = _ALL_RIGHTS_RESERVED | {
    name: _build_templates(name, notices) for name, notices in _LICENSES.items()
}
