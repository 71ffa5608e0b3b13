"""Training data for the licence classifier: public licence names and standard notice text."""

from __future__ import annotations

from typing import NamedTuple


class LicenceFamily(NamedTuple):
    """Names, versions and standard notice sentences that identify a licence family."""

    names: tuple[str, ...]
    versions: tuple[str, ...] = ()
    sentences: tuple[str, ...] = ()


_GNU_VERSIONS = ("version 2", "version 3", "3.0 or later")
_CC_VERSIONS = ("2.0", "3.0", "4.0 International")

FAMILIES = {
    "MIT": LicenceFamily(
        ("MIT License", "License: MIT", "SPDX-License-Identifier: MIT"),
        sentences=(
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files",
        ),
    ),
    "Apache": LicenceFamily(
        ("Apache License", "Apache-2.0"),
        ("Version 2.0",),
        (
            "You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenceFamily(
        ("BSD License", "BSD-3-Clause", "BSD-2-Clause", "BSD-style license"),
        sentences=(
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
        ),
    ),
    "GPL": LicenceFamily(
        ("GNU General Public License", "GPL", "GPLv2", "GPLv3"), _GNU_VERSIONS
    ),
    "LGPL": LicenceFamily(("GNU Lesser General Public License", "LGPL"), _GNU_VERSIONS),
    "AGPL": LicenceFamily(("GNU Affero General Public License", "AGPL"), _GNU_VERSIONS),
    "MPL": LicenceFamily(("Mozilla Public License", "MPL"), ("v. 2.0", "version 1.1")),
    "CC-BY": LicenceFamily(("CC BY", "Creative Commons Attribution"), _CC_VERSIONS),
    "CC-BY-SA": LicenceFamily(
        ("CC BY-SA", "Creative Commons Attribution-ShareAlike"), _CC_VERSIONS
    ),
    "CC-BY-ND": LicenceFamily(
        ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"), _CC_VERSIONS
    ),
    "CC-BY-NC": LicenceFamily(
        (
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
        ),
        _CC_VERSIONS,
    ),
    "public-domain": LicenceFamily(
        ("CC0", "Unlicense"),
        sentences=(
            "This is free and unencumbered software released into the public domain",
            "Dedicated to the public domain",
        ),
    ),
    "all-rights-reserved": LicenceFamily(
        (),
        sentences=(
            "All rights reserved",
            "Copyright, all rights reserved",
            "No part of this publication may be reproduced without prior written permission",
            "Unauthorized copying of this file is strictly prohibited",
        ),
    ),
}

# Common phrasings for citing a licence by name.
CITATION_TEMPLATES = (
    "{}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under a {}",
    "Text is available under {}; additional terms may apply",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation",
)

# Synthetic sentences that resemble a notice but grant none of the licences above.
HARD_NEGATIVES = (
    *(citation.format("Example License") for citation in CITATION_TEMPLATES),
    *(
        citation.format("Sample Public License, version 2.0")
        for citation in CITATION_TEMPLATES
    ),
    "A driving license is issued under the terms of the traffic act",
    "The general public may apply for a license",
    "She studied at MIT and released a new version of the software",
    "The Apache web server is free of charge",
    "The gnu is an antelope",
    "BSD is a family of operating systems",
    "Mozilla released version 3.0 of its browser",
    "All seats are reserved, and all have the same rights",
    "The commons were open to creative work by any person",
    "Send a cc by mail",
    "The name of this domain is public",
)
