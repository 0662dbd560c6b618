"""License statement templates and hard negatives for the license classifier."""

import re
from typing import NamedTuple

UNKNOWN = "unknown"

# Common names for each license family, ordered from the most to the least restrictive family.
LICENSE_NAMES = {
    "proprietary": ["proprietary license"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "agpl": ["GNU Affero General Public License", "AGPL", "AGPLv3"],
    "gpl": ["GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "lgpl": ["GNU Lesser General Public License", "LGPL", "LGPLv3"],
    "mpl": ["Mozilla Public License", "MPL-2.0"],
    "cc-by": ["CC BY 4.0", "CC BY 3.0", "Creative Commons Attribution 4.0"],
    "apache": ["Apache License", "Apache License, Version 2.0", "Apache-2.0"],
    "bsd": ["BSD License", "BSD-2-Clause", "BSD-3-Clause"],
    "mit": ["MIT License", "MIT"],
    "public-domain": ["CC0", "Unlicense"],
}

# Phrases that grant the license whose name follows.
GRANT_PHRASES = [
    "licensed under",
    "licensed under the",
    "released under the",
    "available under the",
    "distributed under the",
    "under the terms of the",
    "SPDX-License-Identifier:",
]

# Suffixes that can follow a license name without changing its family.
NAME_SUFFIXES = [
    "",
    "license",
    "2.0",
    "3.0",
    "4.0",
    "4.0 International",
    "version 3 or later",
]

# Characteristic sentences from license texts and standard notices.
CLAUSES = {
    "proprietary": [
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
    "gpl": ["You should have received a copy of the GNU General Public License"],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "apache": ["You may not use this file except in compliance with the License."],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification",
        "Redistributions of source code must retain the above copyright notice",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "The above copyright notice and this permission notice shall be included in all copies",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ],
}

# Synthetic sentences that use license vocabulary without declaring a license.
HARD_NEGATIVES = [
    "She studied at MIT and later taught at the MIT media lab.",
    "The Apache helicopter was released from service in version 2.0 of the plan.",
    "You may not use this road without a license.",
    "All seats are reserved, and the rights of the general public are not affected.",
    "The prisoner was released under the terms of the treaty.",
    "The bar is licensed under the laws of the state.",
    "Tickets are available under the counter, free of charge.",
    "The load is distributed under the floor.",
    "The GPL and the BSD License differ in what they ask of a distributor.",
    "Lawyers still argue about the GNU General Public License and the MIT License.",
    "Creative Commons is an organization, and Mozilla is another.",
    "Send a copy by mail and CC the editor.",
    "Permission to build was granted to any person who asked.",
    "This work is part of a public debate about source code.",
]

FAMILIES = [UNKNOWN, *LICENSE_NAMES]


class LicenseTemplate(NamedTuple):
    """A license statement. A text can match only if it contains every n-gram of ``name``."""

    family: str
    text: str
    name: str = ""


TEMPLATES = [
    *(
        LicenseTemplate(family, f"{grant} {name}", name)
        for family, names in LICENSE_NAMES.items()
        for name in names
        for grant in GRANT_PHRASES
    ),
    *(
        LicenseTemplate(family, text)
        for family, texts in CLAUSES.items()
        for text in texts
    ),
]


def extract_ngrams(text: str) -> list[str]:
    """Return the distinct lowercase unigrams and bigrams of a reference text from this module."""
    words = re.findall("[a-z0-9]+", text.lower())
    return list(dict.fromkeys([*words, *map(" ".join, zip(words, words[1:]))]))
