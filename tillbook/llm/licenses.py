"""Licences named or quoted in texts, by sentence recognition and ordered rules.

A text is cut into sentences, which are normalised: lower case, only letters,
digits and dots within numbers, single blanks.  Known licence sentences get an
identifier, others none.  Rules then look for runs of identifiers, the most
specific rule first; a run that a rule has used is not used again.

All steps are built-in column functions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Normalised licence sentences: identifier and pattern.  The first that matches counts.
# A pattern must cover the whole sentence, or any whole words of it if it starts with "...".
SENTENCES = (
    ("spdx", r"...spdx license identifier [a-z0-9.]+"),
    ("mit-name", r"...\b(?:released|licensed|distributed|available|provided) under (?:the )?"
                 r"(?:terms of the )?(?:expat|mit)(?: licen[sc]e|(?= see| or| and|$))"),
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy "
                  r"of this software and associated documentation files.*"),
    ("mit-notice", r"the above copyright notice and this permission notice.*shall be included in "
                   r"all copies or substantial portions of the software"),
    ("isc-grant", r"permission to use copy modify and(?: or)? distribute this software for any "
                  r"purpose with or without fee is hereby granted.*"),
    ("as-is", r"(?:the|this) software is provided (?:by .* )?as is.*"),
    ("no-liability", r"in no event shall .* be liable.*"),
    ("bsd-grant", r"redistribution and use in source and binary forms with or without "
                  r"modification are permitted provided that.*"),
    ("bsd-source", r"(?:1 |a )?redistributions of source code must retain.*"),
    ("bsd-binary", r"(?:2 |b )?redistributions in binary form must reproduce.*"),
    ("bsd-endorse", r"(?:3 |c )?neither the name of .* may be used to endorse or promote products "
                    r"derived from this software.*"),
    ("apache-2", r"...\blicensed under the apache license version 2(?:\.0)?(?: the license)?"),
    ("apache-use", r"you may not use this file except in compliance with the license"),
    ("agpl-3", r"...\bgnu affero general public license(?: as published.*)? version 3"
               r"(?: of the license)?(?: or (?:at your option )?any later version)?"),
    ("lgpl-3", r"...\bgnu lesser general public license(?: as published.*)? version 3"
               r"(?: of the license)?(?: or (?:at your option )?any later version)?"),
    ("lgpl-2.1", r"...\bgnu lesser general public license(?: as published.*)? version 2\.1"
                 r"(?: of the license)?(?: or (?:at your option )?any later version)?"),
    ("gpl-3", r"...\bgnu general public license(?: as published.*)? version 3"
              r"(?: of the license)?(?: or (?:at your option )?any later version)?"),
    ("gpl-2", r"...\bgnu general public license(?: as published.*)? version 2"
              r"(?: of the license)?(?: or (?:at your option )?any later version)?"),
    ("mpl-2", r"...\bsubject to the terms of the mozilla public license v(?:ersion)? ?2\.0"),
    ("cc-by-nc-sa", r"...\blicensed under (?:an? |the )?(?:cc by nc sa|creative commons attribution "
                    r"non ?commercial share ?alike)"),
    ("cc-by-nc", r"...\blicensed under (?:an? |the )?(?:cc by nc|creative commons attribution "
                 r"non ?commercial)"),
    ("cc-by-sa", r"...\blicensed under (?:an? |the )?(?:cc by sa|creative commons attribution "
                 r"share ?alike)"),
    ("cc-by", r"...\blicensed under (?:an? |the )?(?:cc by|creative commons attribution)"
              r"(?! n[cd]| no)"),
    ("cc0", r"...\b(?:cc0|creative commons zero)(?: 1\.0)?(?: universal)?"),
    ("reserved", r"...\ball rights reserved"),
)
# Short names of licences, as sentences give them in passing.
NAMES = (
    ("MIT", r"(?:expat|mit)"),
    ("Apache-2.0", r"apache(?: licen[sc]e)?(?: version)? ?v?2(?:\.0)?"),
    ("BSD-3-Clause", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)"),
    ("BSD-2-Clause", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("ISC", r"isc"),
    ("AGPL-3.0", r"(?:agpl|affero general public licen[sc]e)(?: version)? ?v?3(?:\.0)?"),
    ("LGPL-3.0", r"(?:lgpl|lesser general public licen[sc]e)(?: version)? ?v?3(?:\.0)?"),
    ("LGPL-2.1", r"(?:lgpl|lesser general public licen[sc]e)(?: version)? ?v?2\.1"),
    ("GPL-3.0", r"(?:gpl|general public licen[sc]e)(?: version)? ?v?3(?:\.0)?"),
    ("GPL-2.0", r"(?:gpl|general public licen[sc]e)(?: version)? ?v?2(?:\.0)?"),
    ("MPL-2.0", r"(?:mpl|mozilla public licen[sc]e)(?: version)? ?v?2(?:\.0)?"),
    ("EPL-2.0", r"(?:epl|eclipse public licen[sc]e)(?: version)? ?v? ?2(?:\.0)?"),
    ("EPL-1.0", r"(?:epl|eclipse public licen[sc]e)(?: version)? ?v? ?1(?:\.0)?"),
    ("Unlicense", r"unlicense"),
    ("CC-BY-NC-SA", r"cc by nc sa [1-4]\.[05]"), ("CC-BY-NC-ND", r"cc by nc nd [1-4]\.[05]"),
    ("CC-BY-NC", r"cc by nc [1-4]\.[05]"), ("CC-BY-ND", r"cc by nd [1-4]\.[05]"),
    ("CC-BY-SA", r"cc by sa [1-4]\.[05]"), ("CC-BY", r"cc by [1-4]\.[05]"),
)
# These names also mean something else, so the sentence must speak of a licence.
_COMMON_NAMES = ("MIT", "Apache-2.0", "BSD-3-Clause", "BSD-2-Clause", "ISC")
_ENDS = r"(?= see| or| and|$)"
SENTENCES += tuple((f"{name} name", (
    rf"...(?:under (?:the )?(?:terms of (?:the )?)?{pattern}(?: licen[sc]e|{_ENDS})|"
    rf"licen[sc]e {pattern}{_ENDS}|{pattern} licen[sc]e)" if name in _COMMON_NAMES
    else f"...{pattern}")) for name, pattern in NAMES)
# A sentence that denies a licence names none.
_DENIED = (r"\b(?:not|never|no longer)(?: be| been)?"
           r"(?: (?:licen[sc]ed|released|distributed|available|provided))? under\b")
# Licence, and the run of sentence identifiers that shows it.  Earlier rules are more specific.
RULES = (
    ("MIT", ("mit-grant", "mit-notice", "as-is", "no-liability")),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "as-is")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "as-is")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant", "as-is", "no-liability")),
    ("ISC", ("isc-grant", "as-is")),
    ("Apache-2.0", ("apache-2", "apache-use")),
    ("Apache-2.0", ("apache-2",)),
    ("MIT", ("mit-name",)),
    ("AGPL-3.0", ("agpl-3",)),
    ("LGPL-3.0", ("lgpl-3",)),
    ("LGPL-2.1", ("lgpl-2.1",)),
    ("GPL-3.0", ("gpl-3",)),
    ("GPL-2.0", ("gpl-2",)),
    ("MPL-2.0", ("mpl-2",)),
    ("CC-BY-NC-SA", ("cc-by-nc-sa",)),
    ("CC-BY-NC", ("cc-by-nc",)),
    ("CC-BY-SA", ("cc-by-sa",)),
    ("CC-BY", ("cc-by",)),
    ("CC0-1.0", ("cc0",)),
    *((name, (f"{name} name",)) for name, _ in NAMES),
    ("SPDX", ("spdx",)),
    ("All-Rights-Reserved", ("reserved",)),
)
# Every known sentence holds one of these; sentences without them are not looked at further.
HINTS = (r"licen[sc]e|permission|copyright|redistribution|software|liable|endorse|rights|cc0"
         r"|creative\s+commons|gpl|\b[me]pl\b|\bcc[\s-]+by\b"
         r"|under\s+(?:the\s+)?(?:terms\s+of\s+(?:the\s+)?)?"
         r"(?:expat|mit|apache|isc|bsd|new|modified|simplified|[23])\b")
# Names of licences that go on in the next line with a capital.
_NAME_GOES_ON = (r"(?:Affero|Apache|Attribution|Commons|Creative|Foundation|Free|General|GNU|Lesser"
                 r"|Licen[sc]e|MIT|Mozilla|Public|Software|Version)\b")
_TAG = r"(?i)SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() \t-]+)"


def sentences(text: Column) -> Column:
    """The normalised sentences of a text that may belong to a licence."""
    # a sentence ends at a stop before white space and at an empty line; other line
    # ends within it are blanks if the next line goes on in lower case or within a name
    joined = F.regexp_replace(
        text, rf"[ \t]*\n[ \t/*#;-]*(?=[a-z(\"]|{_NAME_GOES_ON})", " ")
    # these stops stand within the notices of licences
    inside = (r"(?<!(?i:License-Identifier|Software Foundation|\bv))"
              r"(?<!(?:^|\n)[ \t/*#-]{0,9}(?i:licen[sc]e))")
    found = F.filter(F.split(joined, inside + r"[.:;!?]+(?=\s|$)|\n"),
                     lambda s: s.rlike(f"(?i){HINTS}"))
    return F.transform(found, lambda s: F.btrim(F.regexp_replace(
        F.lower(s), r"(?<![0-9])\.|\.(?![0-9])|[^\p{L}\p{N}.]+", " "), F.lit(" ")))


def sentence_id(sentence: Column) -> Column:
    """The identifier of a known licence sentence, or null."""
    squeezed = F.regexp_replace(sentence, " +", " ")
    cases = [squeezed.rlike("(?:^| )" + p[3:].removeprefix(r"\b") + "(?: |$)" if p.startswith("...")
                            else f"^{p}$") for _, p in SENTENCES]
    return F.when(~squeezed.rlike(_DENIED), F.coalesce(*[
        F.when(case, F.lit(name)) for case, (name, _) in zip(cases, SENTENCES)]))


def tagged(text: Column) -> Column:
    """The licences that SPDX tags name, without exceptions, "only" and "or later"."""
    names = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_TAG), F.lit(1)), lambda x: F.split(
        F.regexp_replace(x, r"(?i)\s+WITH\s+[^\s()]+|[()]", " "), r"(?i)\s+(?:AND|OR)\s+")))
    names = F.transform(names, lambda x: F.regexp_extract(x, r"^\s*(\S*)", 1))
    names = F.transform(names, lambda x: F.regexp_replace(
        F.regexp_replace(x, r"(?i)(?:-only|-or-later|\+|\.)$", ""),
        r"^(CC-BY(?:-NC)?(?:-SA)?)-[0-9.]+$", "$1"))
    return F.filter(names, lambda x: x != "")


def licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``sentence_ids`` and ``licenses`` (both arrays) for every row of ``docs``.

    ``sentence_ids`` are the known sentences in their order, ``licenses`` the
    distinct licences by the order of the rules; an SPDX tag stands for those it names.  A
    known sentence that no rule uses names no licence, nor does one that denies a licence.
    A missing text has neither.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # the hint is looked for once in the whole text, as most texts hold none
    some = F.when(text.rlike(f"(?i){HINTS}"), sentences(text))
    known = docs.select("doc_id", F.coalesce(F.filter(F.transform(some, sentence_id),
                                                      lambda x: x.isNotNull()),
                                             F.array().cast("array<string>"))
                        .alias("sentence_ids"), text.alias("text"))
    rules = F.array(*[F.struct(F.lit(name).alias("name"),
                               F.lit("".join(f"<{i}>" for i in run)).alias("run"))
                      for name, run in RULES])
    start = F.struct(F.concat(F.lit("<"), F.array_join("sentence_ids", "><"), F.lit(">"))
                     .alias("left"), F.array().cast("array<string>").alias("found"))
    used = F.aggregate(rules, start, lambda state, rule: F.when(
        F.contains(state["left"], rule["run"]),
        F.struct(F.replace(state["left"], rule["run"], F.lit("|")).alias("left"),
                 F.array_append(state["found"], rule["name"]).alias("found"))).otherwise(state))
    return known.select("doc_id", "sentence_ids", F.when(
        F.size("sentence_ids") > 0, F.array_distinct(F.when(
            F.array_contains("sentence_ids", "spdx"),
            F.concat(F.array_remove(used["found"], "SPDX"), tagged(F.col("text"))))
            .otherwise(used["found"])))
        .otherwise(F.array().cast("array<string>")).alias("licenses"))
