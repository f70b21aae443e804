"""Licence names, standard texts and templates used to generate labelled classifier training data."""

UNKNOWN = "unknown"

# Names and aliases for each licence family.
NAMES = {
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"],
    "Apache": ["Apache License", "Apache Software License", "Apache-2.0"],
    "BSD": ["BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"],
    "CC-BY": ["Creative Commons Attribution", "CC BY"],
    "CC-BY-NC": [
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "CC BY-NC",
        "CC BY-NC-ND",
        "CC BY-NC-SA",
    ],
    "CC-BY-ND": ["Creative Commons Attribution-NoDerivatives", "CC BY-ND"],
    "CC-BY-SA": ["Creative Commons Attribution-ShareAlike", "CC BY-SA"],
    "GPL": [
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "ISC": ["ISC License"],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
        "LGPLv3",
    ],
    "MIT": ["MIT License", "Expat License"],
    "MPL": ["Mozilla Public License", "MPL-2.0"],
    "public-domain": ["CC0", "CC0 1.0 Universal", "Creative Commons Zero", "Unlicense"],
}

# Ambiguous names that refer to a licence only in the context of a grant.
SHORT_NAMES = {name: [name] for name in "AGPL Apache BSD GPL ISC LGPL MIT MPL".split()}

# Standard notice and grant texts, as published by the licence stewards.
STANDARD_TEXTS = {
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy"
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "proprietary": [
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file is strictly prohibited.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ],
}

# Templates that grant a licence by name, including text that may follow the name.
GRANT_TEMPLATES = [
    "{}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "This work is licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "SPDX-License-Identifier: {}",
    "Copyright (c) the authors. All rights reserved. Licensed under the {}.",
    "License: {}",
    "You may copy and modify this file under the terms of the {}, or any later version.",
    "The contents of this file are subject to the {}.",
    "Image: a contributor, {}",
]
DUAL_GRANT_TEMPLATES = [
    "Licensed under either the {} or the {}, at your option.",
    "This project is dual-licensed under {} and {}.",
    "SPDX-License-Identifier: {} OR {}",
    "Available under the {} or, alternatively, under the terms of the {}.",
]

# Templates that mention a licence without granting it.
MENTION_TEMPLATES = [
    "This work is not licensed under the {}.",
    "These files are no longer available under the {}.",
    "The code was never released under the {}.",
    "Critics argue that the {} is hard to read.",
    "What is the difference between the {} and other licenses?",
    "Our terms are compatible with the {}.",
    "The history of the {} began long ago.",
    "Many projects choose a license such as the {}.",
]

# Templates reserved for calibration, which must be excluded from training.
HELD_OUT_GRANT_TEMPLATES = [
    "All material on this site is made available under the {}.",
    "We publish our software under the {} for everyone to use.",
    "Reuse is permitted in line with the {}.",
]
HELD_OUT_MENTION_TEMPLATES = [
    "Our logo is not covered by the {}.",
    "A lawyer gave a talk on the {}.",
]

VERSIONS = [
    "",
    "",
    " 3.0",
    " 4.0",
    " 4.0 International License",
    ", Version 2.0",
    ", version 3",
]

# Unsupported licences, and hard negatives that only resemble notices. Both are `unknown`.
OTHER_NAMES = [
    "Artistic License",
    "Boost Software License",
    "Eclipse Public License",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "Open Government Licence",
    "same terms as the original",
]
HARD_NEGATIVES = [
    "A driving license is required under the law.",
    "All seats are reserved for members.",
    "Creative people gather on the commons.",
    "Human rights belong to all.",
    "Permission was granted to use the hall free of charge.",
    "Researchers at MIT released a report.",
    "The Apache server runs on BSD and GNU systems.",
    "The museum is open to the general public.",
    "The new version of the Mozilla browser was released.",
    "This domain is public.",
]

FAMILIES = sorted({*NAMES, *STANDARD_TEXTS})
TEMPLATES = {
    family: NAMES.get(family, []) + STANDARD_TEXTS.get(family, [])
    for family in FAMILIES
}

# Standard texts that identify a family without naming it.
TEXTS_WITHOUT_LICENCE_NAME = {
    family: [
        text
        for text in texts
        if not any(name in text for name in NAMES.get(family, []))
    ]
    for family, texts in STANDARD_TEXTS.items()
}
