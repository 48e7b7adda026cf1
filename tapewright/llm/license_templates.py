"""Notice templates and phrases used for licence detection."""

from collections.abc import Sequence
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """The standard text of a licence notice and the key phrases required for a match."""

    label: str
    text: str
    key_phrases: Sequence[str]


# Licence names that assign their label wherever they occur, regardless of context.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The standard notices and opening sentences of widely used licences.
TEMPLATES = (
    LicenseTemplate(
        "agpl",
        "under the terms of the GNU Affero General Public License as published by the Free "
        "Software Foundation",
        ["affero general public license"],
    ),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved", ["all rights reserved"]
    ),
    LicenseTemplate(
        "apache", "Licensed under the Apache License, Version 2.0", ["apache license"]
    ),
    LicenseTemplate(
        "apache", "SPDX-License-Identifier: Apache-2.0", ["identifier apache"]
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ["source and binary forms", "are permitted"],
    ),
    LicenseTemplate("cc-by", "Licensed under CC BY 4.0", ["cc by"]),
    LicenseTemplate(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
        ["creative commons attribution"],
    ),
    LicenseTemplate("cc-by-nc", "Licensed under CC BY-NC 4.0", ["cc by nc"]),
    LicenseTemplate("cc-by-nd", "Licensed under CC BY-ND 4.0", ["cc by nd"]),
    LicenseTemplate("cc-by-sa", "Licensed under CC BY-SA 4.0", ["cc by sa"]),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication", ["cc0"]),
    LicenseTemplate(
        "gpl",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation",
        ["gnu general public license"],
    ),
    LicenseTemplate(
        "gpl",
        "licensed under the GNU General Public License, version 3",
        ["gnu general public license"],
    ),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL", ["identifier gpl"]),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ["with or without fee", "hereby granted"],
    ),
    LicenseTemplate(
        "lgpl",
        "under the terms of the GNU Lesser General Public License as published by the Free "
        "Software Foundation",
        ["lesser general public license"],
    ),
    LicenseTemplate("mit", "Released under the MIT License", ["mit license"]),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ["hereby granted", "free of charge"],
    ),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT", ["identifier mit"]),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ["mozilla public license"],
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ["unencumbered software", "public domain"],
    ),
)
