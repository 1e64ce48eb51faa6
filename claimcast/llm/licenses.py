"""Which licence each file is under: by its own notices, else by the nearest licence file above it.

A notice is a line, sentence or whole comment that speaks of a licence, copyright or permission; a licence file (LICENSE,
COPYING and the like) is one as a whole too, and that counts before its parts. Templates are short notices, the standard
headers of source files and full licence texts. Notices and templates become TF-IDF vectors over their words, and a notice
names the licence of the template with the greatest cosine, 0.6 or more. Equal notices are compared once, however many files
have them. A file without a notice of its own inherits from the licence file in its directory or the nearest directory
above, found by joining every directory's ancestors with the directories that have one.

Granting a licence wrongly is worse than naming none. Short notices differ in a word or two, so one matches only if it has
the template's names and versions and no restriction beyond the template's. A licence file or a statement of terms that
matches nothing makes the licence "unknown", and that is inherited like any other.

Everything is joins and aggregations in Spark's own functions.
"""

from __future__ import annotations

from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcast.session import materialize, new_workspace

MIN_COSINE = 0.6
UNKNOWN = "unknown"
#: LICENSE, COPYING.LESSER, licence-mit.txt and the like, but no source file whose name begins so.
LICENSE_FILE = (
    r"(^|/)(?i:(un)?licen[cs]e|copying|copyright)((-[A-Za-z0-9-]+|\.[A-Z][A-Z0-9-]+)(\.[0-9]+)*)?(?i:\.(txt|md|markdown|rst|html?))?$"
)
NOTICE = r"(?i)licen[cs]|copyright|spdx|permi(t|ssion)|free software|rights reserved|proprietary"
#: Phrases by which a file states terms of its own.
OWN_TERMS = r"(?i)all rights reserved|proprietary and confidential|spdx-license-identifier|(licen[cs]ed|released|distributed) under"
SHORT_NOTICE_TERMS = 20
#: Words that narrow a licence, and those that, with version numbers, say which licence a short notice means.
RESTRICTIONS = ("nc", "nd", "sa", "noncommercial", "noderivatives", "noderivs", "sharealike", "affero", "lesser")
NAMES = (
    "agpl",
    "apache",
    "bsd",
    "busl",
    "cc",
    "cc0",
    "creative",
    "elastic",
    "gnu",
    "gpl",
    "isc",
    "lgpl",
    "mit",
    "mozilla",
    "mpl",
    "sspl",
)
BREAKS = r"\n|(?<=[.;:])\s+"
COMMENT = r'''/\*[\s\S]*?\*/|<!--[\s\S]*?-->|"""[\s\S]*?"""|(?:(?m:^)[ \t]*(?:#|//|--|;|%).*(?:\r?\n|\z))++'''
WORD = r"[a-z0-9]+(\.[0-9]+)*"

#: Short notices of common licences, by SPDX identifier.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Licensed under the BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "BUSL-1.1": ("Licensed under the Business Source License 1.1", "SPDX-License-Identifier: BUSL-1.1"),
    "Elastic-2.0": ("Licensed under the Elastic License 2.0", "SPDX-License-Identifier: Elastic-2.0"),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2", "SPDX-License-Identifier: GPL-2.0"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0"),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3", "SPDX-License-Identifier: LGPL-3.0"
    ),
    "MIT": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL-2.0": ("subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"),
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

GNU_HEADER = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} as published
by the Free Software Foundation; {1}. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You
should have received a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>."""
GNU_LICENSES = {
    "AGPL-3.0": ("Affero General Public License", "3"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
}
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law
or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
limitations under the License."""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
#: What the Affero licence has in place of the GPL's section 13.
AFFERO_SECTION = """Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this
License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a
computer network an opportunity to receive the Corresponding Source of your version from a network server at no charge."""


def _templates() -> dict[str, tuple[str, ...]]:
    """Short notices, headers and full texts, by SPDX identifier. The Affero licence's text is the GPL's with its own name
    and section 13."""
    found = {name: list(texts) for name, texts in NOTICES.items()}
    for short, title in CREATIVE_COMMONS.items():
        found[f"CC-{short}-4.0"] = [
            f"Licensed under CC {short} 4.0", f"This work is licensed under a Creative Commons {title} 4.0 International License"
        ]
    for file in resources(__package__).joinpath("license_texts").iterdir():
        found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    general = resources(__package__).joinpath("license_texts", "GPL-3.0.txt").read_text(encoding="utf-8")
    affero = general.replace(
        "GNU General Public", "GNU Affero General Public"
    ).replace("GNU GENERAL PUBLIC", "GNU AFFERO GENERAL PUBLIC")
    found["AGPL-3.0"] = [f"{affero}\n{AFFERO_SECTION}"]
    for name, (title, version) in GNU_LICENSES.items():
        for terms in (
            f"version {version} of the License", f"either version {version} of the License, or (at your option) any later version"
        ):
            found[name].append(GNU_HEADER.format(title, terms))
    found["Apache-2.0"].append(APACHE_HEADER)
    found["MPL-2.0"].append(MPL_HEADER)
    for name in found.keys() - NOTICES.keys():
        found[name].append(f"SPDX-License-Identifier: {name}")
    return {name: tuple(texts) for name, texts in sorted(found.items())}


TEMPLATES = _templates()


def _terms(texts: DataFrame) -> DataFrame:
    """How often each text (columns ``key`` and ``notice``) has each of its words."""
    words = F.regexp_extract_all(F.lower("notice"), F.lit(WORD), F.lit(0))
    return texts.select("key", F.explode(words).alias("term")).groupBy("key", "term").agg(F.count("*").alias("n"))


def _directory(path: str) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def match_notices(notices: DataFrame, templates: dict[str, tuple[str, ...]], folder: str) -> DataFrame:
    """The licence and cosine of each distinct notice (columns ``key`` and ``notice``) that resembles a template."""
    spark = notices.sparkSession
    known = [(f"{name} {i}", name, text) for name, texts in templates.items() for i, text in enumerate(texts)]
    known = spark.createDataFrame(known, "key string, license string, notice string")
    counts = materialize(
        _terms(notices.withColumn("key", F.concat(F.lit("notice "), "key"))).unionByName(_terms(known)), f"{folder}/terms"
    )
    texts = counts.select("key").distinct().count()
    rarity = counts.groupBy("term").agg(F.log1p(F.lit(texts) / F.count("*")).alias("rarity"))
    weighted = counts.join(rarity, "term").select("key", "term", (F.col("n") * F.col("rarity")).alias("weight"))
    weighted = materialize(weighted, f"{folder}/weights")
    restricts = F.col("term").isin(*RESTRICTIONS)
    names = restricts | F.col("term").isin(*NAMES) | F.col("term").rlike("^[0-9]")
    length = weighted.groupBy("key").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"),
        F.count_if(restricts).alias("restrictions"),
        F.when(F.count("*") <= SHORT_NOTICE_TERMS, F.count_if(names)).alias("names"),
    )
    templated = weighted.join(known.select("key", "license"), "key").join(length, "key")
    templated = templated.select(
        "term",
        F.col("key").alias("template"),
        "license",
        F.col("names").alias("needed"),
        (F.col("weight") / F.col("length")).alias("share"),
    )
    dots = weighted.where("key like 'notice %'").join(templated, "term").groupBy("key", "template", "license", "needed")
    dots = dots.agg(
        F.sum(F.col("weight") * F.col("share")).alias("dot"),
        F.count_if(names).alias("named"),
        F.count_if(restricts).alias("restricted"),
    )
    cosines = dots.join(length, "key").where("needed is null or (named = needed and restricted = restrictions)")
    cosines = cosines.select("key", "license", F.round(F.col("dot") / F.col("length"), 6).alias("cosine"))
    best = cosines.where(F.col("cosine") >= MIN_COSINE).groupBy("key").agg(F.max(F.struct("cosine", "license")).alias("best"))
    return best.select(F.expr("substring(key, 8)").alias("key"), "best.license", "best.cosine")


def file_licenses(
    files: DataFrame,
    path_column: str = "path",
    text_column: str = "text",
    templates: dict[str, tuple[str, ...]] = TEMPLATES,
) -> DataFrame:
    """One row per file: path, license, cosine, and ``inherited_from``, the directory whose licence file decided; null for a
    file's own notice.

    A file with notices of several licences gets that of the closest match, ties by name; a licence file that resembles a
    template as a whole gets that one's. The licence is "unknown", with a null cosine, for a licence file (an empty one too)
    or a file that states terms of its own if nothing in it matches, and below a directory with such a licence file. License
    and cosine are null where neither notice nor directory tells; so are those of null and empty texts outside licensed
    directories. A null path has neither. Rows that repeat a path share the notices of all of them and keep a row each. An
    empty table gives an empty result, and other columns are ignored.
    """
    folder = new_workspace(files.sparkSession, "licenses")
    named = files.select(F.col(path_column).cast("string").alias("path"), F.col(text_column).cast("string").alias("text"))
    parts = F.concat(F.split("text", BREAKS), F.regexp_extract_all("text", F.lit(COMMENT), F.lit(0)))
    parts = F.filter(parts, lambda part: part.rlike(NOTICE))
    parts = F.when(F.col("path").rlike(LICENSE_FILE), F.array_append(parts, F.col("text"))).otherwise(parts)
    is_license = F.col("path").rlike(LICENSE_FILE)
    found = named.fillna("", "text").where(is_license | F.col("text").rlike(NOTICE))
    found = found.select("path", "text", F.explode(F.array_distinct(parts)).alias("notice"))
    found = found.select(
        "path", "notice", F.coalesce(is_license & (F.col("notice") == F.col("text")), F.lit(False)).alias("whole")
    )
    found = materialize(found.withColumn("key", F.sha2("notice", 256)), f"{folder}/notices")
    matched = match_notices(found.groupBy("key").agg(F.min("notice").alias("notice")), templates, folder)
    own = found.select("path", "whole", "key", F.col("notice").rlike(OWN_TERMS).alias("states")).join(matched, "key", "left")
    own = own.where("license is not null or whole or states")
    verdict = F.struct(
        F.col("license").isNotNull().alias("known"), "whole", "cosine", F.coalesce("license", F.lit(UNKNOWN)).alias("license")
    )
    own = materialize(own.groupBy("path").agg(F.max(verdict).alias("own")), f"{folder}/own")

    licensed = own.where(is_license).groupBy(_directory("path").alias("above"))
    licensed = licensed.agg(F.when(F.min("own.known"), F.max("own")).otherwise(F.min("own")).alias("given"))
    depth = F.when(F.col("directory") == "", 0).otherwise(F.size(F.split("directory", "/")))
    ancestors = F.expr("transform(sequence(0, depth), n -> substring_index(directory, '/', n))")
    directories = named.select(_directory("path").alias("directory")).where("directory is not null").distinct()
    directories = directories.withColumn("depth", depth)
    nearest = directories.select("directory", F.explode(ancestors).alias("above")).join(licensed, "above")
    nearest = nearest.groupBy("directory").agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("nearest"))

    placed = named.select(
        "path", _directory("path").alias("directory")
    ).join(own, "path", "left").join(nearest, "directory", "left")
    decided = F.coalesce("own", "nearest.given")
    return placed.select(
        "path",
        decided["license"].alias("license"),
        decided["cosine"].alias("cosine"),
        F.when(F.col("own").isNull(), F.col("nearest.above")).alias("inherited_from"),
    )
