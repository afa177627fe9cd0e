"""Notice templates for common licences, keyed by SPDX identifier.

Only short notices and standard headers are included. To match full licence texts on more than their titles,
pass a table of full texts, such as the SPDX licence list.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROPRIETARY_LICENSE = "LicenseRef-All-Rights-Reserved"

# Common names and aliases for each licence.
LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0",),
}

# Format strings that turn a licence name into a notice.
NOTICE_FORMATS = (
    "{}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under the {}",
)

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
    Public License as published by the Free Software Foundation, either version {} of the License, or (at your option)
    any later version."""
_BSD_HEADER = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

# Standard header text for each licence.
LICENSE_HEADERS = {
    "AGPL-3.0": _GNU_HEADER.format("Affero General", 3),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. Unless required by applicable law or agreed to in writing, software distributed
        under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
        express or implied. See the License for the specific language governing permissions and limitations under the
        License.""",
    "BSD-2-Clause": _BSD_HEADER,
    "BSD-3-Clause": f"""{_BSD_HEADER} Neither the name of the copyright holder nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written permission.""",
    "GPL-2.0": _GNU_HEADER.format("General", 2),
    "GPL-3.0": _GNU_HEADER.format("General", 3),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", 2.1),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", 3),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    PROPRIETARY_LICENSE: "All rights reserved.",
}


def build_default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in notices and headers, plus an SPDX tag per named licence, as `license` and `text` rows."""
    notices = [
        (spdx_id, fmt.format(name))
        for spdx_id in LICENSE_NAMES
        for name in LICENSE_NAMES[spdx_id]
        for fmt in NOTICE_FORMATS
    ]
    spdx_tags = [
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in LICENSE_NAMES
    ]
    licenses, texts = zip(*notices, *spdx_tags, *LICENSE_HEADERS.items(), strict=True)
    rows = F.arrays_zip(
        F.lit(list(licenses)).alias("license"), F.lit(list(texts)).alias("text")
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows))
