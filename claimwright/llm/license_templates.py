"""Default templates for the license scanner, keyed by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"


class LicenseTemplate(NamedTuple):
    license: str
    category: str
    text: str


# A short notice is one of these prefixes followed by one of a license's names.
NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
LICENSE_NAMES = {
    ("MIT", PERMISSIVE): ("the MIT License",),
    ("ISC", PERMISSIVE): ("the ISC License",),
    ("BSD-2-Clause", PERMISSIVE): ("the BSD 2-Clause License",),
    ("BSD-3-Clause", PERMISSIVE): ("the BSD 3-Clause License",),
    ("Apache-2.0", PERMISSIVE): (
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    ("MPL-2.0", COPYLEFT): ("the Mozilla Public License, version 2.0",),
    ("GPL-2.0", COPYLEFT): ("the GNU General Public License, version 2",),
    ("GPL-3.0", COPYLEFT): ("the GNU General Public License, version 3",),
    ("LGPL-2.1", COPYLEFT): ("the GNU Lesser General Public License, version 2.1",),
    ("LGPL-3.0", COPYLEFT): ("the GNU Lesser General Public License, version 3",),
    ("AGPL-3.0", COPYLEFT): ("the GNU Affero General Public License, version 3",),
    ("CC0-1.0", PERMISSIVE): ("CC0 1.0",),
    ("CC-BY-4.0", PERMISSIVE): ("CC BY 4.0", "a Creative Commons Attribution 4.0"),
    ("CC-BY-SA-4.0", COPYLEFT): (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0",
    ),
    ("CC-BY-NC-4.0", RESTRICTED): (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ),
    ("CC-BY-ND-4.0", RESTRICTED): (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0",
    ),
}

# Grant clauses and standard file headers, as published in the licenses.
BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: 1. Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
BSD_NO_ENDORSEMENT_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission."""
GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version."""
LICENSE_PARAGRAPHS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "BSD-2-Clause": BSD_TERMS,
    "BSD-3-Clause": f"{BSD_TERMS} {BSD_NO_ENDORSEMENT_CLAUSE}",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "GPL-2.0": GNU_HEADER.format("General", "2"),
    "GPL-3.0": GNU_HEADER.format("General", "3"),
    "LGPL-2.1": GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": GNU_HEADER.format("Lesser General", "3"),
    "AGPL-3.0": GNU_HEADER.format("Affero General", "3"),
}


def default_templates() -> list[LicenseTemplate]:
    templates = [
        LicenseTemplate(
            "LicenseRef-All-Rights-Reserved", RESTRICTED, "All rights reserved"
        )
    ]
    for (spdx_id, category), names in LICENSE_NAMES.items():
        texts = [f"{prefix} {name}" for name in names for prefix in NOTICE_PREFIXES]
        texts += [LICENSE_PARAGRAPHS[spdx_id]] if spdx_id in LICENSE_PARAGRAPHS else []
        templates += [LicenseTemplate(spdx_id, category, text) for text in texts]
    return templates
