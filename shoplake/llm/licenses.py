"""License statements in texts, found by ordered signature rules.

A text is reduced to its lower-case words with single spaces between them, so the rules
don't depend on punctuation, line breaks or case.  Each license family has several
signatures, regular expressions over these words.  They run only on texts that hold one of
the family's keywords, without which none of them can match.

Signatures have a priority.  A detection that lies inside another of the same or a better
priority is dropped: a bare name inside a full statement, or a short name inside a longer
one.  Required phrases have the best priority, so they are always reported.

All of it is one column expression; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.columns import let
from shoplake.sources.tables import read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that are always reported, with their labels.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

# (label, keywords between bars, name inside a statement, name that identifies the license by itself)
V2, V3 = "(?: version| v)? ?2(?: 0)?", "(?: version| v)? ?3(?: 0)?"
LICENSE = " licen[sc]e"
FAMILIES = (
    ("mit", " mit | expat ", f"(?:mit|expat)(?:{LICENSE})?", f"(?:mit|expat){LICENSE}"),
    ("mit-0", " mit ", f"mit(?:{LICENSE})? (?:0|no attribution)", "mit no attribution"),
    ("apache-2", " apache ", f"apache(?: software)?(?:{LICENSE})?{V2}", f"apache(?: software)?{LICENSE}{V2}"),
    ("apache-1.1", " apache ", f"apache(?: software)?(?:{LICENSE})?(?: version)? 1 1", f"apache{LICENSE} 1 1"),
    ("bsd-2", " bsd ", f"(?:simplified|2 clause|freebsd) bsd(?:{LICENSE})?", f"bsd 2 clause(?:{LICENSE})?"),
    ("bsd-3", " bsd ", f"(?:new|modified|revised|3 clause) bsd(?:{LICENSE})?", f"bsd 3 clause(?:{LICENSE})?"),
    ("bsd-4", " bsd ", f"(?:original|4 clause) bsd(?:{LICENSE})?", f"bsd 4 clause(?:{LICENSE})?"),
    ("bsd", " bsd ", f"bsd(?: style)?(?:{LICENSE})?", f"bsd(?: style)?{LICENSE}"),
    ("gpl-2", " gpl| general public licen", f"(?:gnu )?(?:general public{LICENSE}|gpl){V2}", f"(?:gnu )?gpl{V2}"),
    ("gpl-3", " gpl| general public licen", f"(?:gnu )?(?:general public{LICENSE}|gpl){V3}", f"(?:gnu )?gpl{V3}"),
    ("gpl", " gpl | general public licen", f"(?:gnu )?(?:general public{LICENSE}|gpl)", f"gnu general public{LICENSE}"),
    ("lgpl-2.1", " lgpl| lesser general public licen",
     f"(?:gnu )?(?:lesser general public{LICENSE}|lgpl)(?: version| v)? ?2 1", "lgpl v?2 1"),
    ("lgpl-3", " lgpl| lesser general public licen",
     f"(?:gnu )?(?:lesser general public{LICENSE}|lgpl){V3}", f"lgpl{V3}"),
    ("lgpl", " lgpl | general public licen", f"(?:gnu )?(?:(?:lesser|library) general public{LICENSE}|lgpl)",
     f"gnu (?:lesser|library) general public{LICENSE}"),
    ("agpl-3", " agpl| affero general public licen",
     f"(?:gnu )?(?:affero general public{LICENSE}|agpl){V3}", f"agpl{V3}"),
    ("agpl", " agpl | affero general public licen",
     f"(?:gnu )?(?:affero general public{LICENSE}|agpl)", f"gnu affero general public{LICENSE}"),
    ("gfdl", " gfdl | free documentation licen",
     f"(?:gnu )?(?:free documentation{LICENSE}|gfdl)", f"gnu free documentation{LICENSE}"),
    ("mpl-1.1", " mpl| mozilla public licen", f"(?:mozilla public{LICENSE}|mpl)(?: version| v)? ?1 1", "mpl 1 1"),
    ("mpl-2", " mpl| mozilla public licen", f"(?:mozilla public{LICENSE}|mpl){V2}", f"mozilla public{LICENSE}"),
    ("epl-1", " epl| eclipse public licen", f"(?:eclipse public{LICENSE}|epl)(?: version| v)? ?1(?: 0)?", "epl 1 0"),
    ("epl-2", " epl| eclipse public licen", f"(?:eclipse public{LICENSE}|epl){V2}", f"eclipse public{LICENSE}"),
    ("eupl", " eupl | european union public licen",
     f"(?:european union public licen[sc]e|eupl)(?: v?1 [0-2])?", "european union public licen[sc]e"),
    ("cddl", " cddl | common development and distribution licen",
     f"(?:common development and distribution{LICENSE}|cddl)(?: 1 [01])?",
     f"common development and distribution{LICENSE}"),
    ("cc0", " cc0 | cc zero | creative commons zero ",
     "(?:cc0|cc zero|creative commons zero)(?: 1 0)?(?: universal)?", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", " cc by | creative commons attribution ",
     "(?:cc by|creative commons attribution)(?: [1-4] [05])?", "cc by(?: [1-4] [05])?"),
    ("cc-by-sa", " cc by | creative commons attribution ",
     "(?:cc by sa|creative commons attribution share ?alike)(?: [1-4] [05])?", "cc by sa"),
    ("cc-by-nd", " cc by | creative commons attribution ",
     "(?:cc by nd|creative commons attribution no ?deriv[a-z]*)(?: [1-4] [05])?", "cc by nd"),
    ("cc-by-nc", " cc by | creative commons attribution ",
     "(?:cc by nc|creative commons attribution non ?commercial)(?: [1-4] [05])?",
     "creative commons attribution non ?commercial"),
    ("cc-by-nc-sa", " cc by | creative commons attribution ",
     "(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1-4] [05])?",
     "cc by nc sa"),
    ("cc-by-nc-nd", " cc by | creative commons attribution ",
     "(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv[a-z]*)(?: [1-4] [05])?",
     "cc by nc nd"),
    ("isc", " isc ", f"isc(?:{LICENSE})?", f"isc{LICENSE}"),
    ("zlib", " zlib | libpng ", f"(?:zlib|libpng)(?: libpng)?(?:{LICENSE})?", f"zlib{LICENSE}"),
    ("boost-1", " boost ", f"boost(?: software)?{LICENSE}(?: version)?(?: 1 0)?", f"boost software{LICENSE}"),
    ("artistic-2", " artistic ", f"(?:perl )?artistic{LICENSE}{V2}", f"artistic{LICENSE}{V2}"),
    ("artistic", " artistic ", f"(?:perl )?artistic{LICENSE}", f"artistic{LICENSE}"),
    ("unlicense", " unlicense ", "unlicense", "the unlicense"),
    ("wtfpl", " wtfpl ", "wtfpl", "wtfpl"),
    ("ofl", " open font licen", f"(?:sil )?open font{LICENSE}(?: 1 1)?", f"open font{LICENSE}"),
    ("odbl", " odbl | database licen",
     f"(?:open (?:data commons )?(?:open )?database{LICENSE}|odbl)(?: 1 0)?", f"open database{LICENSE}"),
    ("python-2", " python software foundation licen| psf licen",
     f"(?:python software foundation|psf){LICENSE}(?: version)?(?: 2)?", f"psf{LICENSE}"),
    ("postgresql", " postgresql ", f"postgresql{LICENSE}", f"postgresql{LICENSE}"),
    ("public-domain", " public domain ", "public domain(?: dedication)?", "(?:in|into) the public domain"),
    ("proprietary", " proprietary licen| commercial licen| all rights reserved ",
     f"(?:proprietary|commercial){LICENSE}", "all rights reserved"),
)

# (priority, what stands before a family's name); priority 0 is kept for PHRASES.
STATEMENTS = (
    (1, "spdx licen[sc]e identifier"),
    (2, "(?:licen[sc]ed|released|distributed|published|provided|available)(?: to you)? under"
        "(?: the)?(?: terms(?: and conditions)?(?: of)?)?(?: the| an?)?"),
    (2, "(?:subject|according|pursuant) to(?: the)?(?: terms(?: and conditions)? of)?(?: the| an?)?"),
    (2, "(?:under|covered by|governed by)(?: the)?(?: terms of)?(?: the| an?)?"),
    (2, "licen[sc]e(?:s|d)?(?: is| type| as)?(?: the)?"),
)
BARE_PRIORITY = 3
# How sure a detection of each priority is.
CONFIDENCE = (1.0, 1.0, 0.9, 0.6)
DETECTIONS = "array<struct<start:int,neg_end:int,priority:int,label:string>>"


def signature_rules() -> list[tuple[list[str], str, list[tuple[int, str]]]]:
    """All rules as (keywords, label, [(priority, pattern)]), required phrases first."""
    rules = [([f" {phrase} "], label, [(0, f" {phrase}(?= )")]) for phrase, label in PHRASES]
    for label, keywords, name, bare in FAMILIES:
        signatures = [(priority, f" {before} {name}(?= )") for priority, before in STATEMENTS]
        rules.append((keywords.split("|"), label, [*signatures, (BARE_PRIORITY, f" {bare}(?= )")]))
    return rules


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def plain_words(text: Column) -> Column:
    """Lower-case words of a text, each after one space, and a space at the end."""
    padded = F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" "))
    return F.regexp_replace(F.lower(padded), SEPARATORS, " ")


def _places(words: Column, label: Column, rule: Column) -> Column:
    """Where one pattern matches, as word positions (the end is exclusive)."""
    matches = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
    between = F.split(words, rule["pattern"])
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("k"), F.array().cast(DETECTIONS).alias("found"))

    def step(state: Column, match: Column) -> Column:
        return let(state["at"] + _spaces(F.get(between, state["k"])), lambda begin: F.struct(
            (begin + _spaces(match)).alias("at"), (state["k"] + 1).alias("k"),
            F.concat(state["found"], F.array(F.struct(
                begin.alias("start"), (-(begin + _spaces(match))).alias("neg_end"),
                rule["priority"].alias("priority"), label.alias("label")))).alias("found")))

    return F.aggregate(matches, start, step, lambda state: state["found"])


def _without_contained(found: Column) -> Column:
    """Drop detections inside another of the same or a better priority."""
    levels = range(len(CONFIDENCE))

    def step(state: Column, d: Column) -> Column:
        covered = F.greatest(*(F.when(d["priority"] >= p, state[f"end{p}"]).otherwise(F.lit(-1)) for p in levels))
        ends = [F.when(d["priority"] == p, F.greatest(state[f"end{p}"], -d["neg_end"]))
                .otherwise(state[f"end{p}"]).alias(f"end{p}") for p in levels]
        kept = F.when(-d["neg_end"] > covered, F.concat(state["kept"], F.array(d))).otherwise(state["kept"])
        return F.struct(*ends, kept.alias("kept"))

    start = F.struct(*(F.lit(-1).alias(f"end{p}") for p in levels), F.array().cast(DETECTIONS).alias("kept"))
    # Sorted by start, the longest first, then by priority: what contains comes first.
    return F.aggregate(F.array_sort(found), start, step, lambda state: state["kept"])


def license_places(words: Column) -> Column:
    """Detections in :func:`plain_words` as an array of (start, neg_end, priority, label).

    Positions count words from 0; ``neg_end`` is minus the exclusive end.
    """
    rules = F.array(*(F.struct(
        F.array(*map(F.lit, keywords)).alias("keywords"), F.lit(label).alias("label"),
        F.array(*(F.struct(F.lit(p).alias("priority"), F.lit(pattern).alias("pattern"))
                  for p, pattern in signatures)).alias("signatures"))
        for keywords, label, signatures in signature_rules()))
    possible = F.filter(rules, lambda rule: F.exists(rule["keywords"], lambda keyword: F.contains(words, keyword)))
    found = F.flatten(F.transform(possible, lambda rule: F.flatten(F.transform(
        rule["signatures"], lambda signature: _places(words, rule["label"], signature)))))
    return _without_contained(found)


def find_licenses(text: Column) -> Column:
    """License statements of a text as a struct; a null text has no words.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` for the
    required phrases; ``labels`` of all detections; ``score``, the surest detection's
    confidence (0 without any).
    """

    def summary(words: Column, places: Column) -> Column:
        base = F.filter(places, lambda d: d["priority"] == 0)
        starts = F.transform(base, lambda d: d["start"].cast("long"))
        listed = lambda ds: F.array_join(F.array_sort(F.array_distinct(F.transform(ds, lambda d: d["label"]))), ",")
        best = F.array_min(F.transform(places, lambda d: d["priority"]))
        score = F.lit(0.0)
        for priority, confidence in enumerate(CONFIDENCE):
            score = F.when(best == priority, F.lit(confidence)).otherwise(score)
        return F.struct(
            (_spaces(words) - 1).cast("long").alias("n_words"), F.size(base).cast("long").alias("n_base"),
            F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
            listed(base).alias("base_labels"), listed(places).alias("labels"), score.alias("score"))

    return let(plain_words(text), lambda words: let(license_places(words), lambda places: summary(words, places)))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License statements in every document."""
    docs = read_table(spark, sf_dir, "documents")
    return docs.select("doc_id", find_licenses(F.col("text")).alias("f")).select("doc_id", "f.*")
