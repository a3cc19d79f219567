"""Default notice templates for license scanning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

# Template name, license, and the standard public wording that names or grants that license.
NOTICES = [
    ("apache-2-name", "Apache-2.0", "Apache License, Version 2.0"),
    (
        "apache-2-header",
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,'
        " either express or implied.",
    ),
    (
        "bsd-grant",
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    ("cc-by-4-name", "CC-BY-4.0", "CC BY 4.0"),
    ("cc-by-4-title", "CC-BY-4.0", "Creative Commons Attribution 4.0"),
    ("cc-by-nc-4-name", "CC-BY-NC-4.0", "CC BY-NC 4.0"),
    (
        "cc-by-nc-4-title",
        "CC-BY-NC-4.0",
        "Creative Commons Attribution-NonCommercial 4.0",
    ),
    ("cc-by-nc-nd-4-name", "CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
    ("cc-by-nc-sa-4-name", "CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    ("cc-by-nd-4-name", "CC-BY-ND-4.0", "CC BY-ND 4.0"),
    ("cc-by-sa-4-name", "CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("cc-by-sa-4-title", "CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    ("cc0-name", "CC0-1.0", "CC0 1.0 Universal"),
    ("gnu-agpl-3-name", "AGPL-3.0", "Affero General Public License, version 3"),
    ("gnu-gpl-2-name", "GPL-2.0", "GNU General Public License, version 2"),
    ("gnu-gpl-3-name", "GPL-3.0", "GNU General Public License, version 3"),
    (
        "gnu-gpl-header",
        "GPL-family",
        "is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License as published by the Free Software Foundation",
    ),
    ("gnu-lgpl-3-name", "LGPL-3.0", "Lesser General Public License, version 3"),
    (
        "isc-grant",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    ("mit-name", "MIT", "under the MIT License"),
    (
        "mit-grant",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("mpl-2-name", "MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("rights-reserved", "All-Rights-Reserved", "All rights reserved"),
    (
        "unlicense-grant",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]


def load_license_templates(spark: SparkSession) -> DataFrame:
    """Return :data:`NOTICES` as a DataFrame with ``template``, ``license`` and ``text`` columns."""
    columns = ("template", "license", "text")
    rows = [
        struct(*(lit(value).alias(name) for name, value in zip(columns, notice)))
        for notice in NOTICES
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*rows)))
