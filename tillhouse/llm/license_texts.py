"""Training text for the license classifier: license names, standard notices and hard negatives."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    family: str
    license: str
    text: str


# Each license's family, SPDX identifier (or the family name if no version is given) and common names.
_LICENSE_NAMES = (
    ("MIT", "MIT", ("the MIT License", "the Expat License")),
    ("ISC", "ISC", ("the ISC License",)),
    ("BSD", "BSD", ("the BSD License", "a BSD-style license")),
    ("BSD", "BSD-2-Clause", ("the BSD 2-Clause License", "the Simplified BSD License")),
    ("BSD", "BSD-3-Clause", ("the BSD 3-Clause License", "the New BSD License")),
    (
        "Apache",
        "Apache-2.0",
        ("the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0"),
    ),
    (
        "MPL",
        "MPL-2.0",
        (
            "the Mozilla Public License, v. 2.0",
            "the Mozilla Public License 2.0",
            "MPL 2.0",
        ),
    ),
    ("GPL", "GPL", ("the GNU General Public License", "the GNU GPL")),
    ("GPL", "GPL-2.0", ("the GNU General Public License, version 2", "GPLv2")),
    ("GPL", "GPL-3.0", ("the GNU General Public License, version 3", "GPLv3")),
    ("LGPL", "LGPL", ("the GNU Lesser General Public License", "the GNU LGPL")),
    ("LGPL", "LGPL-2.1", ("the GNU Lesser General Public License, version 2.1",)),
    (
        "LGPL",
        "LGPL-3.0",
        ("the GNU Lesser General Public License, version 3", "LGPLv3"),
    ),
    (
        "AGPL",
        "AGPL-3.0",
        ("the GNU Affero General Public License", "the GNU AGPL", "AGPLv3"),
    ),
    (
        "CC-BY",
        "CC-BY-4.0",
        ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    ),
    (
        "CC-BY-SA",
        "CC-BY-SA-4.0",
        ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 License"),
    ),
    (
        "CC-BY-ND",
        "CC-BY-ND-4.0",
        ("CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 License"),
    ),
    (
        "CC-BY-NC",
        "CC-BY-NC-4.0",
        ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 License"),
    ),
    (
        "CC-BY-NC",
        "CC-BY-NC-SA-4.0",
        ("CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike"),
    ),
    (
        "CC-BY-NC",
        "CC-BY-NC-ND-4.0",
        ("CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives"),
    ),
    ("public-domain", "CC0-1.0", ("CC0 1.0 Universal", "Creative Commons Zero")),
    ("public-domain", "Unlicense", ("the Unlicense",)),
)

# Common phrasings for declaring a named license.
_NOTICE_FORMATS = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Available under {}.",
    "This work is licensed under {}.",
    "You may use it under the terms of {}.",
    "License: {}",
)

# Excerpts from the standard license notices.
_NOTICES = (
    (
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    (
        "BSD",
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    (
        "Apache",
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    (
        "MPL",
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    *[
        (
            family,
            family,
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{variant}General Public License as published by the Free Software Foundation",
        )
        for family, variant in (("GPL", ""), ("LGPL", "Lesser "), ("AGPL", "Affero "))
    ],
    (
        "public-domain",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("public-domain", "public-domain", "This work is dedicated to the public domain."),
    ("public-domain", "public-domain", "This work is in the public domain."),
    ("proprietary", "proprietary", "All rights reserved."),
    (
        "proprietary",
        "proprietary",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
    ),
    (
        "proprietary",
        "proprietary",
        "No part of this publication may be reproduced without prior written permission.",
    ),
)

TEMPLATES = (
    *[
        Template(family, spdx, notice_format.format(name))
        for family, spdx, names in _LICENSE_NAMES
        for name in names
        for notice_format in _NOTICE_FORMATS
    ],
    *[
        Template(family, spdx, f"SPDX-License-Identifier: {spdx}")
        for family, spdx, _ in _LICENSE_NAMES
    ],
    *[Template(family, spdx, f"License: {spdx}") for family, spdx, _ in _LICENSE_NAMES],
    *[Template(*notice) for notice in _NOTICES],
)

# Licenses outside the supported families.
_OTHER_LICENSE_NAMES = (
    "the Eclipse Public License 2.0",
    "the Artistic License, Version 2.0",
    "the Open Font License, version 1.1",
    "the Open Government Licence v3.0",
    "the GNU Free Documentation License",
    "a commercial license",
    "the end user license agreement",
)

# Examples of the unknown class: unsupported licenses, and unrelated text that shares vocabulary with a notice.
HARD_NEGATIVES = (
    *[
        notice_format.format(name)
        for name in _OTHER_LICENSE_NAMES
        for notice_format in _NOTICE_FORMATS
    ],
    "SPDX-License-Identifier: Zlib",
    "She studied at MIT and lost her driving license there.",
    "The MIT campus is open to the general public.",
    "Er kam mit dem Zug.",
    "The Apache lived in the southwest.",
    "The Apache web server, version 2.0, was released under pressure.",
    "The GNU compiler runs on BSD and on most other systems.",
    "Mozilla released version 3 of its browser, which is free of charge.",
    "All seats are reserved, and all rights of way remain open.",
    "The story has been in the public domain since Monday.",
    "The commons is a creative place, and attribution of the murals is unclear.",
    "Please cc me by 4 and send a copy of the documentation files.",
    "Planning permission is granted provided that the following week stays dry.",
    "This work is dedicated to my parents.",
    "The source code of this software is hard to modify.",
    "Smoking is strictly prohibited in this part of the building.",
)
