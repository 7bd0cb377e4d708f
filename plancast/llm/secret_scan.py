"""Secret scans over every version of every file, by an incremental blob ledger.

Texts are addressed by their content.  The ledger remembers which rule versions
have scanned which blob and what they found.  A run scans only the pairs of
blob and rule version that the ledger lacks, each blob once however many paths
hold it, and joins the findings back to all paths.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plancast.llm.columns import with_batch_columns
from plancast.llm.storage import small, written


@dataclass(frozen=True)
class Rule:
    """A kind of secret: leftmost matches of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    any_case: bool = False

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | re.IGNORECASE if self.any_case else re.ASCII)


ASSIGN = Rule(
    "assign",
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2, least=12, any_case=True,
)
ACCESS = Rule("access", "AKIA[A-Z0-9]+", least=18)
HEX = Rule("hex", "[0-9a-f]+", least=16)
#: Marks around the lines of a key, as in quoted or commented text, and line ends, real or spelled out.
MARK, LINE_END = r"""[\t "',>#*|]""", r"(?:\r?\n|(?:\\r)?\\n)"
BETWEEN = f"(?:{MARK}|{LINE_END})"
#: From the BEGIN line through the END line.  Without an END line, to the end of the base64 lines;
#: the last of them may be short, and is then alone on its line or follows on the same one.
PRIVATE_KEY = Rule(
    "private_key",
    "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    "(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
    rf"|(?:{BETWEEN}*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:{BETWEEN}*+[A-Za-z0-9+/]{{20,}}+=*+)++"
    rf"(?:{MARK}++[A-Za-z0-9+/]++=*+|{MARK}*+{LINE_END}{MARK}*+[A-Za-z0-9+/]++=*+(?={MARK}*+(?:[\r\n\\]|\Z)))?)?",
)
SIGNED_TOKEN = Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")
#: In the order in which findings with the same start are listed.
RULES = (ASSIGN, ACCESS, HEX, PRIVATE_KEY, SIGNED_TOKEN)

FINDING = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("version", T.StringType()),
     T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
)
LEDGER = T.StructType(
    [T.StructField("blob", T.StringType()), T.StructField("versions", T.ArrayType(T.StringType())),
     T.StructField("findings", T.ArrayType(FINDING))]
)


def find(text: str, rules: list[tuple[Rule, re.Pattern]]) -> list[dict]:
    """Findings in code points, the end exclusive, by start and then in the order of ``rules``."""
    found = [
        (m.start(), i, m.end())
        for i, (rule, pattern) in enumerate(rules)
        for m in pattern.finditer(text)
        if m.end(rule.group) - m.start(rule.group) >= rule.least
    ]
    return [{"kind": rules[i][0].kind, "version": rules[i][0].version, "start": a, "end": b} for a, i, b in sorted(found)]


def scan_new(versions: DataFrame, ledger: DataFrame, path: str, text: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for the blobs that some of the rules have not seen.

    ``versions`` has columns ``path``, ``text`` and ``blob``.  Of the paths that
    hold a blob, the smallest one's text is scanned (each time, if its row repeats).
    """
    wanted = F.array(*[F.lit(r.version) for r in rules])
    seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("versions")).alias("_seen"))
    places = written(versions.select(F.col(path).alias("_path"), "blob"), "blobs")
    firsts = places.groupBy("blob").agg(F.min("_path").alias("_path"))
    todo = (
        firsts.join(seen, "blob", "left")
        .withColumn("versions", F.array_except(wanted, F.coalesce("_seen", F.array().cast("array<string>"))))
        .where(F.size("versions") > 0).select(F.col("blob").alias("_blob"), "_path", "versions")
    )
    if ledger.isEmpty():
        # all blobs are new: leaving out the other paths of each moves no text while these are few
        others = places.join(firsts.withColumnRenamed("_path", "_first"), "blob").where("not _path <=> _first").select(F.col("blob").alias("_blob"), "_path")
        same = F.col(path).eqNullSafe(F.col("_path")) & (F.col("blob") == F.col("_blob"))
        blobs = versions.join(small(written(others, "other-paths")), same, "left_anti").withColumn("versions", wanted)
    else:
        blobs = versions.join(small(written(todo, "blobs-to-scan")), F.col(path).eqNullSafe(F.col("_path")) & (F.col("blob") == F.col("_blob")))

    def make():
        ready = [(r, r.compiled()) for r in rules]

        def run(column: pa.Array) -> list[pa.Array]:
            found = []
            for row in column.to_pylist():
                own = set(row["versions"])
                found.append(find(row["text"] or "", [r for r in ready if r[0].version in own]))
            return [pa.array(found, pa.list_(pa.struct(
                [("kind", pa.string()), ("version", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]

        return run

    packed = blobs.select("blob", "versions", F.struct(F.col(text).alias("text"), "versions").alias("_scan"))
    return with_batch_columns(packed, "_scan", [LEDGER["findings"]], make).select(LEDGER.names)


def address(text: str) -> Column:
    """The address of a text, a null one counting as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def findings(df: DataFrame, ledger: str, path: str, text: str, rules: tuple[Rule, ...]) -> DataFrame:
    """Bring the ledger up to date with the texts of ``df`` and return all blobs with findings: ``_blob`` and ``_found``."""
    spark = df.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    known = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    before = spark.read.schema(LEDGER).parquet(ledger) if known else spark.createDataFrame([], LEDGER)
    scan_new(df.select(path, text, address(text).alias("blob")), before, path, text, rules).write.mode("append").parquet(ledger)
    rank = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.version, i)])
    one = F.struct(F.col("f.start").alias("start"), rank[F.col("f.version")].alias("rank"), F.col("f.kind").alias("kind"), F.col("f.end").alias("end"))
    return (
        spark.read.schema(LEDGER).parquet(ledger).select("blob", F.explode("findings").alias("f"))
        .where(F.col("f.version").isin(*[r.version for r in rules]))
        .groupBy(F.col("blob").alias("_blob")).agg(F.array_sort(F.collect_set(one)).alias("_found"))
    )


def scan(
    df: DataFrame, ledger: str, path: str, text: str = "text", out: str = "findings", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """``df`` without ``text``, with all findings in its text as an array column ``out``.

    ``ledger`` is a folder that this call creates or adds to; one writer at a
    time.  A null text counts as empty and has no findings (an empty array).
    Rows of ``df`` are kept as they are, repeated ones too, and other columns
    pass through.
    """
    found = findings(df, ledger, path, text, rules)
    listed = F.transform("_found", lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end")))
    kept = [c for c in df.columns if c.lower() not in (text.lower(), out.lower())]
    empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    rows = df.select(*kept, address(text).alias("_address"))
    return rows.join(found, F.col("_address") == F.col("_blob"), "left").select(*kept, F.coalesce(listed, empty).alias(out))


def masked(
    df: DataFrame, ledger: str, path: str, text: str = "text", mask: str = "[SECRET]", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """``df`` with every secret in ``text`` replaced by ``mask``; overlapping findings get one.

    Null texts stay null; all rows and columns stay.
    """
    found = findings(df, ledger, path, text, rules).withColumnRenamed("_blob", "_address")
    piece = lambda begin, end: F.substr(F.col(text), begin + 1, end - begin)
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    step = lambda s, f: F.struct(
        F.when(f["start"] >= s["at"], F.concat(s["done"], piece(s["at"], f["start"]), F.lit(mask))).otherwise(s["done"]).alias("done"),
        F.greatest(s["at"], f["end"]).alias("at"))
    clean = F.aggregate("_found", start, step, lambda s: F.concat(s["done"], F.substr(F.col(text), s["at"] + 1)))
    joined = df.join(small(written(found, "findings")), address(text) == F.col("_address"), "left")
    return joined.select(*[F.when(F.col("_found").isNull(), F.col(text)).otherwise(clean).alias(text) if c == text else c for c in df.columns])


def spelled(findings) -> Column:
    """Findings as text: kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])))
