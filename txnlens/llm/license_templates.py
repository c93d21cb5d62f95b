"""Default templates for the license scan: license names and standard notices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Minimum word-level edit similarity required to match a notice.
NOTICE_MIN_SCORE = 0.7

# Common names of the four most widely used license families, mapped to their labels.
FAMILY_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Additional license names and standard phrases, mapped to their labels.
OTHER_NAMES = {
    "all rights reserved": "all-rights-reserved",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1.0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
}

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {}"
    " Public License as published by the Free Software Foundation, either version 3 of the"
    " License, or (at your option) any later version."
)

# Published notice text for each license, keyed by label.
NOTICES = {
    "agpl": _GNU_NOTICE.format("Affero General"),
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this'
        " file except in compliance with the License. You may obtain a copy of the License at"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met"
    ),
    "gpl": _GNU_NOTICE.format("General"),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies."
    ),
    "lgpl": _GNU_NOTICE.format("Lesser General"),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction"
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If"
        " a copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free"
        " to copy, modify, publish, use, compile, sell, or distribute this software"
    ),
}


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the default ``scan_licenses`` templates: exact-match names and fuzzy-match notices."""
    names = [
        (name, label, name, 1.0) for name, label in (FAMILY_NAMES | OTHER_NAMES).items()
    ]
    notices = [
        (f"{label} notice", label, text, NOTICE_MIN_SCORE)
        for label, text in NOTICES.items()
    ]
    rows = F.array(*[F.struct(*map(F.lit, row)) for row in names + notices])
    return (
        spark.range(0, 1, 1, 1)
        .select(F.inline(rows))
        .toDF("name", "label", "text", "min_score")
    )
