"""Find licence statements by an ordered list of signature rules.

Signatures are regular expressions over a text's words: licences' own wordings, and
sentences that name a licence. A rule is only tried on texts that hold its keyword. Where detections overlap, one that lies inside a
longer one is dropped, and of two that span the same words the rule that stands
first in the list wins: "gnu lesser general public license" is LGPL, not GPL.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oratio.llm.common import read_table
from oratio.llm.license_wordings import KEY_WORDS, WORDINGS

#: Characters between words: ASCII other than letters and digits. Texts are lower-cased first.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
IN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that always count wherever their words stand next to each other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, the licence's names (which "license" follows), and its identifiers as they read without punctuation.
LICENSES = [
    ("agpl", ["(?:gnu )?affero general public"], "agpl"),
    ("lgpl", ["(?:gnu )?lesser general public", "(?:gnu )?library general public"], "lgpl"),
    ("gpl", ["(?:gnu )?general public"], "gpl"),
    ("gfdl", ["(?:gnu )?free documentation"], "gfdl"),
    ("apache", ["apache(?: software)?"], "apache"),
    ("mit", ["mit", "massachusetts institute of technology", "expat"], "mit"),
    ("mit-0", ["mit no attribution"], "mit 0"),
    ("bsd-2-clause", ["simplified bsd", "freebsd", "2 clause bsd", "two clause bsd"], "bsd 2 clause"),
    ("bsd-3-clause", ["new bsd", "revised bsd", "modified bsd", "3 clause bsd", "three clause bsd"], "bsd 3 clause"),
    ("bsd-4-clause", ["original bsd", "4 clause bsd"], "bsd 4 clause"),
    ("bsd", ["bsd(?: style)?"], "bsd"),
    ("0bsd", ["zero clause bsd"], "0bsd"),
    ("isc", ["isc", "internet systems consortium"], "isc"),
    ("mpl", ["mozilla public"], "mpl"),
    ("epl", ["eclipse public"], "epl"),
    ("edl", ["eclipse distribution"], "edl"),
    ("cddl", ["common development and distribution"], "cddl"),
    ("cpl", ["common public"], "cpl"),
    ("cpal", ["common public attribution"], "cpal"),
    ("eupl", ["european union public"], "eupl"),
    ("osl", ["open software"], "osl"),
    ("afl", ["academic free"], "afl"),
    ("ecl", ["educational community"], "ecl"),
    ("artistic", ["(?:perl )?artistic"], "artistic"),
    ("ofl", ["(?:sil )?open font"], "ofl"),
    ("zlib", ["zlib(?: libpng)?"], "zlib"),
    ("libpng", ["libpng"], "libpng"),
    ("boost", ["boost software"], "bsl"),
    ("busl", ["business source"], "busl"),
    ("sspl", ["server side public"], "sspl"),
    ("elastic", ["elastic"], "elastic"),
    ("python", ["python software foundation", "psf", "python"], "psf"),
    ("php", ["php"], "php"),
    ("ruby", ["ruby"], "ruby"),
    ("postgresql", ["postgresql"], "postgresql"),
    ("openssl", ["openssl"], "openssl"),
    ("openldap", ["openldap public"], "oldap"),
    ("ncsa", ["ncsa(?: open source)?", "university of illinois(?: ncsa)?(?: open source)?"], "ncsa"),
    ("w3c", ["w3c software(?: notice and)?"], "w3c"),
    ("x11", ["x11"], "x11"),
    ("unlicense", ["the unlicense"], "unlicense"),
    ("wtfpl", ["do what the fuck you want to public"], "wtfpl"),
    ("cecill", ["cecill(?: free software)?"], "cecill"),
    ("mspl", ["microsoft public"], "ms pl"),
    ("msrl", ["microsoft reciprocal"], "ms rl"),
    ("upl", ["universal permissive"], "upl"),
    ("ipl", ["ibm public"], "ipl"),
    ("apsl", ["apple public source"], "apsl"),
    ("qpl", ["q public"], "qpl"),
    ("odbl", ["open database"], "odbl"),
    ("cc0", ["creative commons zero"], "cc0"),
    ("cc-by-nc-nd", ["creative commons attribution non ?commercial no ?deriv(?:ative)?s"], "cc by nc nd"),
    ("cc-by-nc-sa", ["creative commons attribution non ?commercial share ?alike"], "cc by nc sa"),
    ("cc-by-nc", ["creative commons attribution non ?commercial"], "cc by nc"),
    ("cc-by-nd", ["creative commons attribution no ?deriv(?:ative)?s"], "cc by nd"),
    ("cc-by-sa", ["creative commons attribution share ?alike"], "cc by sa"),
    ("cc-by", ["creative commons attribution"], "cc by"),
]

#: "GPLv2" and "GPL3" are as usual as "GPL version 2".
VERSION = r"(?: ?(?:v(?:ersion)? ?)?\d(?: \d)?)?(?: only| or later)?"
#: Names that are ordinary words or products count only with a grant, an identifier line or a version.
ORDINARY = {"artistic", "elastic", "openssl", "php", "postgresql", "python", "ruby", "x11"}
A_VERSION = r" ?(?:v(?:ersion)? ?)?\d(?: \d)?(?: only| or later)?"
GRANT = r"(?:licensed|released|distributed|published|available) under (?:the )?(?:terms of (?:the )?)?"
#: How a licence is stated by an identifier or by a name, with the score of a detection, surest first.
ID_FORMS = [
    (1.0, "spdx license identifier {}" + VERSION),
    (0.95, GRANT + "{}" + VERSION + "(?: licen[sc]e)?"),
    (0.8, "licen[sc]e (?:is )?{}" + VERSION),
    (0.8, "{}" + VERSION + " licen[sc]ed?"),
]
NAME_FORMS = [(0.95, GRANT + "{} licen[sc]e" + VERSION), (0.9, "(?:the )?{} licen[sc]e" + VERSION)]
#: Every sentence that names a licence holds one of these.
NAMED = f"licen[sc]|(?:released|distributed|published|available){BREAK}under"


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: str
    score: float


def _keyword(name: str) -> str:
    """The longest word that any reading of ``name`` holds."""
    return max(re.findall(r"[a-z0-9]+", re.sub(r"\(\?:[^()]*\)\??|\w* \?\w*", " ", name)), key=len)


def _sure(label: str, form: str) -> str:
    """``form``, with a version required where the licence's name alone says too little."""
    weak = label in ORDINARY and not form.startswith((GRANT, "spdx"))
    return form.replace(VERSION, A_VERSION) if weak else form


@cache
def signature_rules() -> tuple[Rule, ...]:
    """Every wording, and every form of every licence: surest first, then in the order of the lists."""
    rules = [Rule(label, " ".join(w.split()[:KEY_WORDS]), w, 1.0) for label, w in WORDINGS]
    rules += [Rule(label, _keyword(i), _sure(label, form).format(i), score) for score, form in ID_FORMS for label, _, i in LICENSES]
    rules += [Rule(label, _keyword(n), _sure(label, form).format(n), score) for score, form in NAME_FORMS for label, names, _ in LICENSES for n in names]
    return tuple(sorted(rules, key=lambda r: -r.score))


def _gate(rules: tuple[Rule, ...]) -> str:
    """Texts without any of this match no rule: what names a licence, and the keywords of wordings, however parted."""
    keywords = sorted({r.keyword.replace(" ", BREAK) for r in rules if " " in r.keyword})
    return f"{NAMED}|(?<![a-z0-9])(?:{'|'.join(keywords)})" if keywords else NAMED


SPANS = "array<struct<first: int, last: int>>"


def _spans(text: str, pattern: str) -> str:
    """SQL for the word positions of all places where ``pattern`` stands in ``text``, whose words have single blanks around them."""
    whole = f"concat('(?<= )(?:', {pattern}, ')(?= )')"
    before = "a.at + regexp_count(p.before, '[^ ]+')"
    return f"""aggregate(
        zip_with(split({text}, {whole}), regexp_extract_all({text}, {whole}, 0), (before, found) -> struct(before, regexp_count(found, '[^ ]+') AS words)),
        struct(0 AS at, cast(array() AS {SPANS}) AS spans),
        (a, p) -> struct({before} + coalesce(p.words, 0) AS at, CASE WHEN p.words IS NULL THEN a.spans
            ELSE concat(a.spans, array(struct({before} AS first, {before} + p.words - 1 AS last))) END AS spans),
        a -> a.spans)"""


def _rule_table(rules: tuple[Rule, ...]) -> Column:
    fields = [F.struct(F.lit(k).alias("rank"), F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"), F.lit(r.pattern).alias("pattern"), F.lit(r.score).alias("score")) for k, r in enumerate(rules)]
    return F.array(*fields)


def scan_licenses(docs: DataFrame, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """``docs`` with ``_n_words``, ``_phrases`` and ``_detections``.

    ``_phrases`` has the places of ``PHRASES`` and ``_detections`` what is left of the rules' detections:
    arrays of ``first`` and ``last`` word (from 0), ``label`` and ``score``. Null and empty texts have no
    words and empty arrays. Repeated rows are scanned alike. Rules see whole texts.
    """
    rules = rules or signature_rules()
    lowered = F.lower(F.coalesce("text", F.lit("")))
    stated = F.when(lowered.rlike(_gate(rules)), F.concat(F.lit(" "), F.regexp_replace(lowered, BREAK, " "), F.lit(" ")))
    scanned = docs.withColumn("_n_words", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(IN_WORD)).cast("long")).withColumn("_said", stated)
    phrases = F.array(*[F.struct(F.lit(p).alias("pattern"), F.lit(label).alias("label")) for p, label in PHRASES.items()])
    tried = F.expr("filter(_rules, r -> contains(_said, r.keyword))")
    found = "array<struct<first: int, last: int, label: string, score: double>>"
    scanned = scanned.withColumns({"_rules": F.when(F.col("_said").isNotNull(), _rule_table(rules)), "_all": phrases}).withColumn("_rules", tried)
    scanned = scanned.withColumns(
        {
            "_phrases": F.expr(f"""coalesce(flatten(transform(filter(_all, r -> contains(_said, r.pattern)), r -> transform(
                {_spans('_said', 'r.pattern')}, s -> struct(s.first, s.last, r.label, 1.0D AS score)))), cast(array() AS {found}))"""),
            # Sorted so that whatever holds a detection comes before it.
            "_found": F.expr(f"""array_sort(flatten(transform(_rules, r -> transform(
                {_spans('_said', 'r.pattern')}, s -> struct(s.first, -s.last AS back, r.rank, r.label, r.score)))))"""),
        }
    )
    outermost = F.expr(f"""aggregate(_found, struct(-1 AS reach, cast(array() AS {found}) AS kept), (a, d) -> CASE WHEN -d.back <= a.reach THEN a
        ELSE struct(-d.back AS reach, concat(a.kept, array(struct(d.first, -d.back AS last, d.label, d.score))) AS kept) END, a -> a.kept)""")
    return scanned.withColumn("_detections", F.coalesce(outermost, F.expr(f"cast(array() AS {found})"))).drop("_said", "_rules", "_all", "_found")


def licenses_found(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licences, and where the usual phrases stand."""
    scanned = scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    joined = "array_join(array_sort(array_distinct({})), ',')"
    return scanned.select(
        "doc_id",
        F.col("_n_words").alias("n_words"),
        F.size("_phrases").cast("long").alias("n_base"),
        F.array_min("_phrases.first").cast("long").alias("first_word"),
        F.array_max("_phrases.first").cast("long").alias("last_word"),
        F.expr(joined.format("_phrases.label")).alias("base_labels"),
        F.expr(joined.format("concat(_phrases.label, _detections.label)")).alias("labels"),
        F.coalesce(F.array_max(F.concat("_phrases.score", "_detections.score")), F.lit(0.0)).alias("score"),
    )
