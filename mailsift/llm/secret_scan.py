"""Secrets in texts, told from look-alikes by a random forest.

Long strings of mixed characters are candidates, and so is every value assigned to a word such
as "password", whatever its length and characters. What their surroundings settle beyond
doubt (a value assigned to a credential, the digest of a commit, a host name) makes
labelled findings. A forest trained on these judges every candidate by its length, the
changes between kinds of characters, how much of it dictionary words cover, where the text
comes from and which words stand next to it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.sampling import part_of
from mailsift.llm.storage import stored
from mailsift.llm.subwords import WORD_START, load_subwords

# "=" belongs to a value only as padding at its end; elsewhere it parts a name from its value.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.~-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_.~=-]))?")
WORD = re.compile(r"[^\W_]+")
# Characters on either side of a candidate in which neighbouring words are sought.
CONTEXT = 60

CREDENTIALS = frozenset("access api apikey auth authorization bearer credential credentials key passphrase passwd password private pwd secret signature token".split())
# A value after a credential word and a sign of assignment, in quotes or up to the next space.
VALUE = re.compile(
    rf"""(?<![^\W_])(?:\w{{0,40}}(?:password|passwd|passphrase|secret)|{"|".join(sorted(CREDENTIALS, key=len, reverse=True))})\d*["'`]?\s{{0,9}}(?:=>|:=|[=:])(?!=)[ \t]{{0,9}}"""
    r"""(?:(?:bearer|basic|token)[ \t]+)?(?:"([^"\n]+)"|'([^'\n]+)'|`([^`\n]+)`|([^\s"'`]+))""",
    re.I,
)
DIGESTS = frozenset("checksum commit digest etag fingerprint guid hash id integrity md5 revision sha sha1 sha256 sha512 uuid version".split())
SAMPLES = frozenset("changeme demo dummy example fake fixture fixtures mock placeholder sample spec test tests testdata todo xxxx your".split())
GENERATED = frozenset("build dist lock min node packages vendor".split())

ISSUED = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[0-9A-Za-z-]{10,}|AIza[0-9A-Za-z_-]{35}|[sr]k_live_[0-9A-Za-z]{20,}|eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+")
ASSIGNED = re.compile(r"""(?:[=:]|=>)\s*(?:(?:bearer|basic|token)\s+)?["'`]?\Z""", re.I)
# Code and templates that stand for a value.
STAND_IN = re.compile(r"[$<{%(\[].*|[\w.]+[(\[].*", re.S)
UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
PLAIN = re.compile(r"[0-9.:/_+-]+|(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}|(?:[\w.-]*/)+[\w.-]*")

FEATURES = ("length", "kind_changes", "digits", "entropy", "dictionary", "sample_path", "generated_path", "credential_before", "digest_before", "sample_near", "assigned")
FINDING_SCHEMA = "doc_id bigint, text_key bigint, start bigint, end bigint, label int, features array<double>"


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def covered(value: str, dictionary: frozenset[str], longest: int) -> float:
    """Share of the characters in dictionary words, taking the longest word at each place."""
    low, at, inside = value.lower(), 0, 0
    while at < len(low):
        for size in range(min(longest, len(low) - at), 2, -1):
            if low[at : at + size] in dictionary:
                inside += size
                at += size
                break
        else:
            at += 1
    return inside / len(value)


def _mixed(value: str) -> bool:
    """Whether a value has at least two kinds of letters and digits, one inside the other."""
    return len({_kind(c) for c in value[1:]} - {3}) > 1


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each value assigned to a credential and each other long, mixed string, in order."""
    found = []
    for m in VALUE.finditer(text):
        start, end = m.span(m.lastindex)
        if m.lastindex == 4:  # without quotes: parameters of an address and closing marks end it
            name = re.search(r"[?&][\w.-]*\Z", text[max(0, m.start() - CONTEXT) : m.start()])
            value = re.split("[&#]", text[start:end])[0] if name or text[m.start() - 1 : m.start()] in ("?", "&") else text[start:end]
            end = start + len(value.rstrip(".,;:)]}>"))
        if end > start:
            found.append((start, end))
    at = 0
    for m in CANDIDATE.finditer(text):
        start, value = m.start(), m[0].rstrip(".-")
        while at < len(found) and found[at][1] <= start:
            yield found[at]
            at += 1
        apart = at == len(found) or start + len(value) <= found[at][0]
        if apart and len(value) >= 16 and _mixed(value):
            yield start, start + len(value)
    yield from found[at:]


def describe(text: str, start: int, end: int, path: set[str], dictionary: frozenset[str], longest: int) -> tuple[int | None, list[float]]:
    """What is certain about a candidate (1 secret, 0 none, else None) and its features, as FEATURES lists them."""
    value, before = text[start:end], text[max(0, start - CONTEXT) : start]
    last = [w.lower() for w in WORD.findall(before)[-3:]]
    near = {*last, *(w.lower() for w in WORD.findall(text[end : end + CONTEXT])[:2])}
    credential, digest = not CREDENTIALS.isdisjoint(last), not DIGESTS.isdisjoint(last)
    sample = not SAMPLES.isdisjoint(near) or any(w in value.lower() for w in ("example", "changeme", "xxxx"))
    assigned = bool(ASSIGNED.search(before))
    given = credential and assigned
    label = None
    if sample or UUID.fullmatch(value) or PLAIN.fullmatch(value) and not (given and value.isdigit()) or digest and not credential:
        label = 0
    elif given and (value.lower() in dictionary or STAND_IN.fullmatch(value)):
        label = 0
    elif ISSUED.fullmatch(value) or given and _mixed(value) and (len(value) >= 16 or any(map(str.isdigit, value)) and " " not in value):
        label = 1
    kinds = [*map(_kind, value)]
    counts = Counter(value)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    changes = sum(a != b for a, b in zip(kinds, kinds[1:])) / max(len(value) - 1, 1)
    numbers = [math.log(len(value)), changes, kinds.count(0) / len(value), entropy, covered(value, dictionary, longest)]
    return label, numbers + [float(x) for x in (not SAMPLES.isdisjoint(path), not GENERATED.isdisjoint(path), credential, digest, sample, assigned)]


def find_candidates(docs: DataFrame, vocabulary_path: str, path_col: str | None = "source") -> DataFrame:
    """A row per candidate in whole texts, with its certain label, if any, and its features.

    ``text_key`` tells texts apart. ``path_col`` names a column with the path or source of a
    document. The dictionary is the vocabulary's pieces of three letters or more.
    """
    pieces = {p.removeprefix(WORD_START).lower() for p in load_subwords(vocabulary_path)[0]}
    dictionary = frozenset(p for p in pieces if len(p) > 2 and p.isalpha())
    longest = max(map(len, dictionary), default=0)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, key, text, path in zip(*(c.to_pylist() for c in batch.columns)):
                words = None
                for start, end in candidates(text or ""):
                    words = words if words is not None else {w.lower() for w in WORD.findall(path or "")}
                    found.append((doc, key, start, end, *describe(text, start, end, words, dictionary, longest)))
            columns = [*zip(*found)] or [[]] * 6
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["doc_id", "text_key", "start", "end", "label", "features"])

    path = F.col(path_col).cast("string") if path_col and path_col in docs.columns else F.lit(None).cast("string")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string").alias("text"), path.alias("path"))
    return rows.mapInArrow(find, FINDING_SCHEMA)


def train_forest(findings: DataFrame, max_findings: int = 100_000, trees: int = 20) -> RandomForestClassificationModel | None:
    """A forest fitted on labelled findings; None unless there are both secrets and others.

    ``findings`` has ``features`` and ``label`` (null: unknown). About ``max_findings`` of
    each label are used at most, picked by a hash.
    """
    labelled = findings.filter("label is not null").select(F.col("label").cast("double").alias("label"), "features")
    picked = [part_of(labelled.filter(F.col("label") == x), "features", max_findings) for x in (0, 1)]
    sample = picked[0].union(picked[1]).select("label", array_to_vector("features").alias("features")).persist()
    try:
        sizes = dict(sample.groupBy("label").count().collect())
        if len(sizes) < 2:
            return None
        weight = F.when(F.col("label") == 1, 1 / sizes[1.0]).otherwise(1 / sizes[0.0]) * sum(sizes.values()) / 2
        return RandomForestClassifier(numTrees=trees, maxDepth=6, seed=1, weightCol="weight").fit(sample.withColumn("weight", weight))
    finally:
        sample.unpersist()


def find_secrets(docs: DataFrame, vocabulary_path: str, path_col: str | None = "source") -> DataFrame:
    """Every candidate in every text with the forest's verdict.

    Returns ``doc_id``, ``start`` and ``end`` (code points, end exclusive), ``text_key``,
    ``probability`` and ``is_secret`` (from 0.5 on). The secret itself isn't repeated.

    The forest learns from the findings of the same texts that are certain. If those are all
    of one kind, there is nothing to learn: certain secrets get 1 and all else 0. Null and
    empty texts have no candidates. Null ids and repeated rows are kept, and an empty table
    gives no rows.
    """
    findings = stored(find_candidates(docs, vocabulary_path, path_col), "secret-candidates")
    forest = train_forest(findings)
    if forest is None:
        judged = findings.withColumn("probability", F.coalesce(F.col("label"), F.lit(0)).cast("double"))
    else:
        judged = forest.transform(findings.withColumn("features", array_to_vector("features")).drop("label")).withColumn("probability", vector_to_array("probability")[1])
    return judged.select("doc_id", "start", "end", "text_key", "probability", (F.col("probability") >= 0.5).alias("is_secret"))


def without_secrets(docs: DataFrame, secrets: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mark`` and ``n_chars``, if there, counted anew.

    ``secrets`` is the result of :func:`find_secrets` on the same texts. All rows and columns stay.
    """
    spans = secrets.filter("is_secret").groupBy("text_key").agg(F.sort_array(F.collect_set(F.struct("start", "end")), asc=False).alias("__spans"))
    # From the last secret to the first, so that earlier places stay right.
    cut = F.aggregate("__spans", F.col("text"), lambda text, s: F.concat(F.substring(text, F.lit(1), s["start"].cast("int")), F.lit(mark), F.substring(text, s["end"].cast("int") + 1, F.length(text))))
    joined = docs.withColumn("__key", F.xxhash64("text")).join(spans.withColumnRenamed("text_key", "__key"), "__key", "left")
    clean = joined.withColumn("text", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(cut))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("__spans").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)
