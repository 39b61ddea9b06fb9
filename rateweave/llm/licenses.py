"""License notices in documents, recognised phrase by phrase.

A text is normalised to lower-case words and sentence ends.  Known phrases of
license texts are found wherever they stand, however the lines are wrapped.
The name of a license counts where the text says that something is licensed
under it, or where it is a sentence, title or "License:" entry of its own; a
mere mention does not.  Each phrase found has an identifier, and identifiers
stand for licenses.  Some sequences of them are one license text, such as the
text of the GPL with the sample notice at its end.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateweave.llm.common import let

LATER = "(?: or(?: at your option)?(?: any)? (?:later|newer)(?: versions?)?)"


def gnu_names(kind: str, short: str, version: str) -> tuple[str, str]:
    """Patterns for a GNU license of this version "or later", and for this version."""
    number = version.replace(".0", "(?: 0)?").replace(".", " ")
    name = f"(?:gnu )?(?:{kind} public license(?: {short})?|{short})"
    by = "(?: as published by the free software foundation)?"

    def pattern(later: str) -> str:
        return (
            f"(?:{name}{by}(?: either)? ?(?:version ?|v ?)?{number}(?: of the license)?{later}{by}"
            f"|version {number}(?:{later} of the {name}{by}| of the {name}{by}{later}))"
        )

    return pattern(LATER), pattern("")


def creative_commons_name(terms: str, version: str) -> str:
    """Pattern for a Creative Commons license such as ``by-nc`` 4.0."""
    words = {"by": "attribution", "nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s"}
    parts = terms.split("-")
    long, number = " ".join(words[t] for t in parts), version.replace(".", " ")
    return f"(?:creative commons |cc )(?:{' '.join(parts)}|{long})(?: license)? {number}"


GNU = [
    ("AGPL", "affero general", "3.0"),
    ("LGPL", "lesser general", "3.0"),
    ("LGPL", "lesser general", "2.1"),
    ("LGPL", "(?:library|lesser) general", "2.0"),
    ("GPL", "general", "3.0"),
    ("GPL", "general", "2.0"),
]
CREATIVE_COMMONS = [
    (terms, version)
    for terms in ("by-nc-sa", "by-nc-nd", "by-nc", "by-sa", "by-nd", "by")
    for version in ("4.0", "3.0", "2.5", "2.0")
]

# Names of licenses: identifier, license and pattern.  Of two names that start
# alike the longer one comes first.
NAMES = [
    ("apache-name", "Apache-2.0", "apache(?: software)?(?: license)? ?(?:version |v ?)?2(?: 0)?"),
    *[
        (f"{short}-{version}{end}-name".lower(), f"{short}-{version}{end}", pattern)
        for short, kind, version in GNU
        for end, pattern in zip(("-or-later", "-only"), gnu_names(kind, short.lower(), version))
    ],
    ("mpl-name", "MPL-2.0", "(?:mozilla public license(?: mpl)?|mpl) ?(?:version |v ?)?2(?: 0)?"),
    *[
        (f"cc-{terms}-{version}-name", f"CC-{terms.upper()}-{version}", creative_commons_name(terms, version))
        for terms, version in CREATIVE_COMMONS
    ],
    ("cc0-name", "CC0-1.0", "(?:(?:creative commons |cc )zero|(?:creative commons )?cc0)(?: v?1 0)?(?: universal)?"),
    ("bsd3-name", "BSD-3-Clause", "(?:(?:new|modified|revised|3 clause|three clause) bsd|bsd 3 clause)"),
    ("bsd2-name", "BSD-2-Clause", "(?:(?:simplified|2 clause|two clause) bsd|bsd 2 clause)"),
    ("isc-name", "ISC", "isc"),
    ("unlicense-name", "Unlicense", "unlicense"),
    ("mit-name", "MIT", "(?:mit|expat)"),
]

# Phrases of license texts, normalised: identifier, license (none where the
# phrase only belongs to a sequence) and pattern.
PHRASES = [
    (
        "mit-grant",
        "MIT",
        "permission is hereby granted free of charge to any person obtaining a copy of this "
        "software and associated documentation files the software to deal in the software "
        "without restriction",
    ),
    (
        "isc-grant",
        "ISC",
        "permission to use copy modify and (?:or )?distribute this software for any purpose with "
        "or without fee is hereby granted provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    (
        "bsd-grant",
        "BSD-2-Clause",
        "redistribution and use in source and binary forms with or without modification are "
        "permitted provided that the following conditions are met",
    ),
    (
        "bsd-endorse",
        None,
        "may be used to endorse or promote products derived from this software without specific "
        "prior written permission",
    ),
    ("unlicense-grant", "Unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc0-waiver", "CC0-1.0", "waived all copyright and related or neighboring rights"),
    ("agpl3-text", "AGPL-3.0-only", "gnu affero general public license version 3 19 november 2007"),
    ("lgpl3-text", "LGPL-3.0-only", "gnu lesser general public license version 3 29 june 2007"),
    ("lgpl2.1-text", "LGPL-2.1-only", "gnu lesser general public license version 2 1 february 1999"),
    ("gpl3-text", "GPL-3.0-only", "gnu general public license version 3 29 june 2007"),
    ("gpl2-text", "GPL-2.0-only", "gnu general public license version 2 june 1991"),
    (
        "gnu-combine",
        None,
        "combine any covered work with a work licensed under version 3 of the gnu (?:affero )?"
        "general public license",
    ),
    ("reserved", "all-rights-reserved", "all rights reserved"),
]

# Sequences that are one license text, and the identifier that stands for it.
SEQUENCES = [
    (["bsd-grant", "bsd-endorse"], "bsd3-name"),
    (["agpl3-text", "gnu-combine", "agpl-3.0-or-later-name"], "agpl3-text"),
    (["gpl3-text", "gnu-combine", "gpl-3.0-or-later-name"], "gpl3-text"),
    (["gpl2-text", "gpl-2.0-or-later-name"], "gpl2-text"),
    (["lgpl2.1-text", "lgpl-2.1-or-later-name"], "lgpl2.1-text"),
]

LICENSE_OF = {i: name for i, name, _ in [*NAMES, *PHRASES] if name}

# A sentence ends at punctuation before white space, at an empty line, or at
# a line break that a capital letter follows; other line breaks wrap it.
SENTENCE_END = r"[.!?;:]+(?=\s|$)|\n(?=\s*(?:\p{Lu}|\n|$))"

# What comes before the name of a license that applies: a statement, or the
# name before it in "licensed under A or B".
STATED = (
    "(?:(?:(?:licensed|released|distributed|redistributed|available|published|provided|offered|"
    "issued|shared|covered|used|modify|modified|copied)(?: it)? under|subject to)(?: either(?: of)?)?"
    "(?: the| a)?(?: (?:terms|conditions)(?: (?:and|or) conditions)? of)?(?: either)?(?: the| a)? "
    r"|\G(?!^)(?: licenses?)? (?:and|or|and or)(?: under)?(?: the| a)? )"
)
# A sentence of its own that has "license" in it, or follows the word.
ALONE = "(?<![^\x01])(?:licen[cs]e\x01(?:the )?|(?=[^\x01]*(?:license|universal))(?:the )?)"
ALONE_END = "(?: license)?(?: mit| january 2004)?(?![^\x01])"


def _spaced(pattern: str) -> str:
    """``pattern`` with sentence ends allowed between words."""
    return pattern.replace(" ", "[ \x01]")


def _any(entries: list[tuple[str, str | None, str]]) -> str:
    return "(?:" + "|".join(pattern for *_, pattern in entries) + ")"


NOTICE = _spaced(rf"\b(?:{_any(PHRASES)}|{STATED}{_any(NAMES)})\b|{ALONE}{_any(NAMES)}{ALONE_END}")


def normalized(text: Column) -> Column:
    """Lower-case words with a space between them, or ``\\x01`` where a sentence ends."""
    ends = F.regexp_replace(F.coalesce(text, F.lit("")), SENTENCE_END, "\x01")
    later = F.regexp_replace(F.lower(ends), r"(gpl[ v0-9.-]*)\+", "$1 or later ")
    words = F.regexp_replace(later, "[^a-z0-9\x01]+", " ")
    return F.trim(F.regexp_replace(words, " ?\x01[ \x01]*", "\x01"))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known license phrases of a text, in order."""

    def identifier(found: Column) -> Column:
        names = [(i, f"(?:.* )?{pattern}{ALONE_END}") for i, _, pattern in NAMES]
        known = [(i, _spaced(f"^{pattern}$")) for i, pattern in [*((i, p) for i, _, p in PHRASES), *names]]
        return F.coalesce(*[F.when(F.regexp_like(found, F.lit(p)), F.lit(i)) for i, p in known])

    return F.transform(F.regexp_extract_all(normalized(text), F.lit(NOTICE), F.lit(0)), identifier)


def match_rules(ids: Column) -> Column:
    """Licenses that a sequence of identifiers stands for, each once, in a fixed order."""
    written = F.concat_ws("", F.transform(ids, lambda i: F.concat(F.lit("<"), i, F.lit(">"))))
    for sequence, whole in SEQUENCES:
        written = F.replace(written, F.lit("".join(f"<{i}>" for i in sequence)), F.lit(f"<{whole}>"))
    shown: dict[str, list[str]] = {}
    for i, name in LICENSE_OF.items():
        shown.setdefault(name, []).append(i)

    def licenses(found: Column) -> Column:
        hits = [
            F.when(F.regexp_like(found, F.lit("<(?:" + "|".join(map(re.escape, own)) + ")>")), F.lit(name))
            for name, own in shown.items()
        ]
        return F.array_compact(F.array(*hits))

    return F.when(F.size(ids) > 0, let(written, licenses)).otherwise(F.array().cast("array<string>"))


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """License phrases and licenses of every document, one row per input row.

    Returns doc_id, sentences (identifiers in text order, repeats included)
    and licenses (each once).  Null and empty texts, and texts without a
    known phrase, have empty arrays.  Other columns are not read.
    """
    return docs.select(
        F.col(doc_id).alias("doc_id"), sentence_ids(F.col(text)).alias("sentences")
    ).select("doc_id", "sentences", match_rules(F.col("sentences")).alias("licenses"))
