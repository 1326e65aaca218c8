"""Default notice templates for license detection."""

from typing import NamedTuple

# License categories, ordered from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)


class LicenseTemplate(NamedTuple):
    """A notice text that identifies a `license`, along with its category from `TERMS`."""

    license: str
    terms: str
    text: str


# Maps (SPDX identifier, license category) to the license's standard notices.
_NOTICES = {
    ("CC0-1.0", "public_domain"): ("CC0 1.0 Universal Public Domain Dedication",),
    ("Unlicense", "public_domain"): (
        "This is free and unencumbered software released into the public domain.",
    ),
    ("MIT", "permissive"): (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    ("Apache-2.0", "permissive"): (
        "Licensed under the Apache License, Version 2.0.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("BSD-2-Clause", "permissive"): (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    ("ISC", "permissive"): (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    ("CC-BY-4.0", "permissive"): (
        "Licensed under CC BY 4.0.",
        "Creative Commons Attribution 4.0 International License",
    ),
    ("CC-BY-SA-4.0", "copyleft"): (
        "Licensed under CC BY-SA 4.0.",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    ("MPL-2.0", "copyleft"): (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    ("GPL-2.0", "copyleft"): (
        "Licensed under the GNU General Public License, version 2.",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
    ),
    ("GPL-3.0", "copyleft"): (
        "Licensed under the GNU General Public License, version 3.",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
    ),
    ("CC-BY-ND-4.0", "no_derivatives"): (
        "Licensed under CC BY-ND 4.0.",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    ("CC-BY-NC-4.0", "non_commercial"): (
        "Licensed under CC BY-NC 4.0.",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    ("LicenseRef-Proprietary", "reserved"): ("All rights reserved.",),
}

STANDARD_NOTICES = tuple(
    LicenseTemplate(spdx_id, terms, text)
    for (spdx_id, terms), texts in _NOTICES.items()
    for text in texts
)
