"""Which licence each file is under: by its own notice, else by the nearest licence file above it.

Notices are compared with templates by the cosine of their TF-IDF vectors. Only
lines and paragraphs that name a licence or grant a right are compared at all.
Licence files are also compared as a whole, with the full texts of the licences.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import written


def _gnu(work: str, name: str, version: str, stop: str = ":") -> list[str]:
    """The first paragraph of the standard header, as the licence words it and with an only version."""
    start = f"This {work} is free software{stop} you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation"
    return [f"{start}, either version {version} of the License, or (at your option) any later version.", f"{start}, version {version} of the License."]


def _short(names: dict[str, list[str]]) -> dict[str, list[str]]:
    """One-line notices that only name a licence: by its identifiers, and by what else it is called."""
    forms = ["License: {}", "Licensed under the {} license.", "Distributed under the terms of the {} license."]
    return {key: [f"SPDX-License-Identifier: {n}" for n in (key, *more) if " " not in n] + [form.format(n) for n in (key, *more) for form in forms]
            for key, more in names.items()}


NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at',
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
            "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "GPL-2.0": _gnu("program", "General Public License", "2", ";"),
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", *_gnu("program", "General Public License", "3")],
    "AGPL-3.0": _gnu("program", "Affero General Public License", "3"),
    "LGPL-2.1": _gnu("library", "Lesser General Public License", "2.1", ";"),
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3.", *_gnu("library", "Lesser General Public License", "3")],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
                     "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
                "You can obtain one at https://mozilla.org/MPL/2.0/."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0 International Public License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "Creative Commons Attribution-ShareAlike 4.0 International Public License"],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely, subject to the following restrictions:"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
#: Identifiers and everyday names of the licences, besides the key itself.
NAMES = {
    "Apache-2.0": ["Apache 2.0"],
    "MIT": [],
    "GPL-2.0": ["GPL-2.0-only", "GPL-2.0-or-later", "GPLv2"],
    "GPL-3.0": ["GPL-3.0-only", "GPL-3.0-or-later", "GPLv3"],
    "AGPL-3.0": ["AGPL-3.0-only", "AGPL-3.0-or-later", "AGPLv3"],
    "LGPL-2.1": ["LGPL-2.1-only", "LGPL-2.1-or-later", "LGPLv2.1"],
    "LGPL-3.0": ["LGPL-3.0-only", "LGPL-3.0-or-later", "LGPLv3"],
    "BSD-2-Clause": ["2-Clause BSD"],
    "BSD-3-Clause": ["3-Clause BSD"],
    "MPL-2.0": ["MPL 2.0"],
    "CC-BY-4.0": [],
    "CC-BY-NC-4.0": [],
    "CC-BY-SA-4.0": [],
    "CC0-1.0": [],
    "ISC": [],
    "Zlib": [],
    "Unlicense": [],
}
TEMPLATES = {key: NOTICES.get(key, []) + short for key, short in _short(NAMES).items()}
#: What every notice holds, and so every template.
TELLING = "licen[cs]e|permission|redistribut|public domain"
SIMILARITY = 0.8
TERM = "[a-z0-9]+(?:[.-][a-z0-9]+)*"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"


def license_texts() -> dict[str, list[str]]:
    """The full text of each licence."""
    texts = {path.name.removesuffix(".txt"): [path.read_text()] for path in sorted(Path(__file__).with_name("license_texts").iterdir())}
    # But for one section, the AGPL is the GPL under its own name.
    return texts | {"AGPL-3.0": [re.sub(r"(?i)(GNU\s+)(General\s+Public)", r"\1Affero \2", texts["GPL-3.0"][0])]}


def template_vectors(templates: dict[str, list[str]] = TEMPLATES, least: float = 1) -> tuple[list[tuple[str, str, float]], dict[str, float], float]:
    """Rows (notice, term, weight) of unit length, each term's rarity, and that of terms in no template; ``least`` is that of terms in all."""
    texts = {f"{name}#{k}": Counter(re.findall(TERM, text.lower())) for name, notices in templates.items() for k, text in enumerate(notices)}
    spread = Counter(term for terms in texts.values() for term in terms)
    rarity = {term: math.log((len(texts) + 1) / (n + 1)) + least for term, n in spread.items()}
    rows = []
    for name, terms in texts.items():
        length = math.sqrt(sum((n * rarity[t]) ** 2 for t, n in terms.items()))
        rows += [(name, t, n * rarity[t] / length) for t, n in terms.items()]
    return rows, rarity, math.log(len(texts) + 1) + least


def license_notices(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """``path``, ``license`` and ``similarity`` of files with a notice: the most similar template, ties by name; for licence files, full texts come first."""
    spark = files.sparkSession
    rows, rarity, rare = template_vectors(templates)
    # Words that all licences use tell nothing about a whole text.
    full, full_rarity, full_rare = template_vectors(license_texts(), least=0)
    notices = F.broadcast(spark.createDataFrame([(*r, False) for r in rows] + [(*r, True) for r in full], "notice string, term string, weight double, whole boolean"))
    rarities = F.broadcast(spark.createDataFrame([(*r, False) for r in rarity.items()] + [(*r, True) for r in full_rarity.items()], "term string, rarity double, whole boolean"))
    text = F.lower("text")
    # A line of a comment that holds no word separates paragraphs, too.
    units = (files.select("path", text.alias("text")).where(F.col("path").isNotNull() & F.col("text").rlike(TELLING))
             .select("path", F.posexplode(F.array_distinct(F.concat(F.split("text", "\n"), F.split("text", r"\n[^\p{L}\p{N}\n]*\n")))).alias("unit", "text"))
             .where(F.col("text").rlike(TELLING)))
    texts = files.where(F.substring_index("path", "/", -1).rlike(LICENSE_FILE)).select("path", F.lit(-1).alias("unit"), text.alias("text"))
    whole = F.col("unit") < 0
    terms = (units.unionByName(texts).select("path", "unit", F.explode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))).alias("term"))
             .groupBy("path", "unit", "term").count().withColumn("whole", whole).join(rarities, ["term", "whole"], "left")
             .withColumn("value", F.col("count") * F.coalesce("rarity", F.when(whole, full_rare).otherwise(rare))))
    terms = written(terms.select("path", "unit", "whole", "term", "value"), "license_terms")
    lengths = terms.groupBy("path", "unit").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("length"))
    alike = terms.join(notices, ["term", "whole"]).groupBy("path", "unit", "notice").agg(F.sum(F.col("value") * F.col("weight")).alias("product"))
    found = (alike.join(lengths.where("length > 0"), ["path", "unit"]).withColumn("similarity", F.round(F.col("product") / F.col("length"), 6)).where(F.col("similarity") >= similarity))
    best = F.min(F.struct((~whole).alias("part"), (-F.col("similarity")).alias("apart"), F.substring_index("notice", "#", 1).alias("license"))).alias("best")
    return found.groupBy("path").agg(best).select("path", "best.license", (-F.col("best.apart")).alias("similarity"))


def licensed_files(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """``files`` (``path``, ``text`` and more) without the text, with ``license``, ``similarity`` and ``declared_in``.

    A file without a notice of its own takes over that of the nearest licence
    file in its folder or above. ``declared_in`` is the path of the file whose
    notice holds; all three are null where there is none, and for null paths.
    Of several licence files in one folder, the first by name counts. Existing
    columns with these names are replaced.
    """
    own = written(license_notices(files, templates, similarity), "license_notices")
    files = files.drop("text", "license", "similarity", "declared_in")
    folder, name = F.regexp_extract("path", "^(.*/)?", 0), F.substring_index("path", "/", -1)
    folders = written(own.where(name.rlike(LICENSE_FILE)).groupBy(folder.alias("folder")).agg(F.min(F.struct("path", "license", "similarity")).alias("above")), "license_folders")
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.when(n > 0, "/").otherwise("")))
    inherited = (files.where("path is not null").select("path").distinct().join(own.select("path"), "path", "left_anti")
                 .select("path", F.explode(above).alias("folder")).join(folders, "folder")
                 .groupBy("path").agg(F.max(F.struct(F.length("folder").alias("depth"), "above")).alias("nearest"))
                 .select("path", "nearest.above.license", "nearest.above.similarity", F.col("nearest.above.path").alias("declared_in")))
    return files.join(written(own.withColumn("declared_in", F.col("path")).unionByName(inherited), "licenses"), "path", "left").select(*files.columns, "license", "similarity", "declared_in")
