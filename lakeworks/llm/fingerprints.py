"""Fingerprints that tell which passages differ between two versions of a text.

A fingerprint stands for an invertible Bloom lookup table: the digest of every passage is XORed
into one cell in each of three rows. Subtracting two tables cancels what both versions have;
peeling recovers the differing digests from cells that hold a single one, which a check
inside each digest tells. If digests remain entangled, both tables are built anew with more cells.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.cells import refine_cells
from lakeworks.llm.shared import bounded_rows, saved, whole_text
from lakeworks.session import load_table

# A passage ends with its line, or with its sentence.
PASSAGE_END = r"(?<=[.!?])[\x20\x09-\x0D]+|[\x0A-\x0D]+"
# A longer passage is cut after so many words, at one word of eight on average. In a run of
# characters without a space, as in Chinese, each character from the 33rd on counts as a word.
WHOLE_WORDS = 32
CUT_ODDS = 8
WORD_START = r"(?<=[\x20\x09-\x0D])(?![\x20\x09-\x0D])"
MANY_WORDS = rf"^(?:[^\x20\x09-\x0D]*+[\x20\x09-\x0D]++){{{WHOLE_WORDS}}}"
LONG_RUN = r"(?:^|(?<=[\x20\x09-\x0D]))[^\x20\x09-\x0D]{33}"
RUN_START = WORD_START + r"|(?<=[^\x20\x09-\x0D]{32,64})(?![\x20\x09-\x0D]|\p{Cs})"
# Repetitive text may have no word to cut at; its pieces end after so many characters.
PIECE = r"[^\n]{1,1000}"
# Cells in each row of a table: at least so many per passage, and eight times as many with each retry.
CELLS_PER_PASSAGE = 64
RETRIES = 5
PEEL_ROUNDS = 10
CHECK_BITS = 24
CELLS = "array<struct<at: bigint, digests: bigint>>"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _check(digest: Column) -> Column:
    return F.xxhash64(F.shiftrightunsigned(digest, CHECK_BITS)).bitwiseAND((1 << CHECK_BITS) - 1)


def _pieces(passage: Column) -> Column:
    """Cut a passage at words chosen by their hash, so that an edit changes only the pieces around it.

    Whether a word ends a piece depends on nothing after it: what precedes an edit stays as it is.
    """
    def marked(words: Column) -> Column:
        ends = lambda word, at: (at >= WHOLE_WORDS) & (F.pmod(F.xxhash64(F.get(words, at - 1), word), F.lit(CUT_ODDS)) == 0)
        return F.transform(words, lambda word, at: F.when(ends(word, at), F.concat(word, F.lit("\n"))).otherwise(word))

    words = F.when(passage.rlike(LONG_RUN), F.split(passage, RUN_START)).otherwise(F.split(passage, WORD_START))
    return F.split(F.regexp_replace(F.array_join(_with(words, marked), ""), PIECE, "$0\n"), "\n+")


def passages(text: Column) -> Column:
    """A text's distinct passages, long ones in pieces."""
    found = F.transform(F.split(text, PASSAGE_END), lambda passage: F.when(
        passage.rlike(MANY_WORDS) | passage.rlike(LONG_RUN), _pieces(passage)).otherwise(F.array(passage)))
    return F.array_distinct(F.array_remove(F.flatten(found), ""))


def passage_digest(passage: Column) -> Column:
    """40 bits of a passage's hash and 24 bits that check them."""
    high = F.shiftleft(F.shiftrightunsigned(F.xxhash64(passage), CHECK_BITS), CHECK_BITS)
    return high.bitwiseOR(_check(high))


def passage_digests(text: Column) -> Column:
    """The digests of a text's distinct passages."""
    return F.transform(passages(text), passage_digest)


def _row_cells(most: Column) -> Column:
    """Cells per row for texts of at most so many passages, a power of two."""
    return F.pow(F.lit(2), F.ceil(F.log2(F.greatest(most, F.lit(1)) * CELLS_PER_PASSAGE))).cast("bigint")


def _entries(digest: Column, row_cells: Column) -> Column:
    """The three cells of a passage, one per row."""
    return F.array(*[F.struct(
        (row * row_cells + F.xxhash64(digest, F.lit(row)).bitwiseAND(row_cells - 1)).alias("at"),
        digest.alias("digests")) for row in range(3)])


def _added(cells: Column) -> Column:
    """Add up cells with the same place and leave out those that become empty."""
    def step(table: Column, cell: Column) -> Column:
        return _with(F.try_element_at(table, F.lit(-1)), lambda last: F.when(last.at == cell.at, F.concat(
            F.slice(table, 1, F.size(table) - 1),
            F.array(F.struct(cell.at.alias("at"), last.digests.bitwiseXOR(cell.digests).alias("digests")))))
            .otherwise(F.concat(table, F.array(cell))))

    return F.filter(F.aggregate(F.sort_array(cells), F.array().cast(CELLS), step), lambda c: c.digests != 0)


def lookup_table(digests: Column, row_cells: Column) -> Column:
    """The cells in use of the table that holds all digests; ``row_cells`` is a power of two."""
    return _added(F.flatten(F.transform(digests, lambda d: _entries(d, row_cells))))


def subtract(left: Column, right: Column) -> Column:
    """The table of the digests that only one of two tables holds."""
    return _added(F.concat(left, right))


def peel(table: Column, row_cells: Column) -> Column:
    """All digests in a table, or null if some stay entangled."""
    def step(state: Column, _: Column) -> Column:
        single = F.array_distinct(F.transform(F.filter(
            state.cells, lambda c: _check(c.digests) == c.digests.bitwiseAND((1 << CHECK_BITS) - 1)), lambda c: c.digests))
        rest = lambda found: _added(F.concat(state.cells, F.flatten(F.transform(found, lambda d: _entries(d, row_cells)))))
        return F.when(F.size(state.cells) == 0, state).otherwise(_with(single, lambda found: F.struct(
            F.when(F.size(found) == 0, state.cells).otherwise(rest(found)).alias("cells"),
            F.concat(state.found, found).alias("found"))))

    start = F.struct(table.alias("cells"), F.array().cast("array<bigint>").alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEEL_ROUNDS)), start, step,
                       lambda state: F.when(F.size(state.cells) == 0, state.found))


def differing_passages(left: Column, right: Column) -> Column:
    """Digests that only one of two digest arrays has, found through tables of growing size."""
    first = _row_cells(F.greatest(F.size(left), F.size(right)))

    def attempt(found: Column, retry: Column) -> Column:
        cells = first * F.pow(F.lit(8), retry).cast("bigint")
        return F.coalesce(found, _with(cells, lambda n: peel(subtract(lookup_table(left, n), lookup_table(right, n)), n)))

    return F.aggregate(F.sequence(F.lit(0), F.lit(RETRIES)), F.lit(None).cast("array<bigint>"), attempt)


def _likeness(left: Column, right: Column, differing: Column) -> Column:
    """Shared passages over all passages of two texts, from 0 to 1; two empty texts are alike."""
    return F.when(left + right == 0, F.lit(1.0)).otherwise((left + right - differing) / (left + right + differing))


def fingerprint(digests: Column) -> Column:
    """A text's lookup table in short: the digests in it, from which their cells follow for any table size."""
    return F.array_join(F.transform(F.sort_array(digests), F.hex), ".")


def add_likeness(rows: DataFrame, versions: list[str]) -> DataFrame:
    """Compare the first of several digest arrays with each other one, through tables of both; adds near_<version>.

    ``rows`` has one row per doc_id. All tables are filled and subtracted in one aggregation of numbers.
    A first round of peeling recovers nearly all differences; where digests stay entangled, their
    tables are built anew with more cells, and in the end the digests are compared one by one.
    """
    first, others = versions[0], versions[1:]
    rows = rows.repartition("doc_id")  # everything below keeps this partitioning
    pairs = F.array(*[F.struct(F.lit(i).alias("pair"), F.concat(first, v).alias("digests"), _row_cells(
        F.greatest(F.size(first), F.size(v))).alias("row_cells")) for i, v in enumerate(others)])
    place = lambda row: F.lit(row) * F.col("row_cells") + F.xxhash64("digest", F.lit(row)).bitwiseAND(F.col("row_cells") - 1)
    cells = (rows.select("doc_id", F.inline(pairs))
             .select("doc_id", "pair", "row_cells", F.explode("digests").alias("digest"))
             .select("doc_id", "pair", "row_cells", "digest", F.explode(F.array(*map(place, range(3)))).alias("at"))
             .groupBy("doc_id", "pair", "row_cells", "at").agg(F.bit_xor("digest").alias("digests")).where("digests != 0"))
    single = _check(F.col("digests")) == F.col("digests").bitwiseAND((1 << CHECK_BITS) - 1)
    peeled = (cells.groupBy("doc_id", "pair", F.when(single, F.col("digests")).alias("single"))
              .agg(F.bit_xor(F.when(F.col("at") < F.col("row_cells"), F.col("digests"))).alias("first_row"))
              .groupBy("doc_id", "pair").agg(F.count("single").alias("count"), F.bit_xor("single").alias("recovered"),
                                             F.bit_xor("first_row").alias("all")))
    # The first row holds every digest once: what was recovered is complete if it adds up to the same.
    complete = F.when(F.col("recovered") == F.col("all"), F.col("count")).otherwise(-1)
    found = peeled.withColumn("differing", complete).groupBy("doc_id").agg(
        *[F.max(F.when(F.col("pair") == i, F.col("differing"))).alias(f"differing_{v}") for i, v in enumerate(others)])

    def near(v: str) -> Column:
        one_by_one = F.concat(F.array_except(first, v), F.array_except(v, first))
        anew = F.size(F.coalesce(differing_passages(F.col(first), F.col(v)), one_by_one))
        count = F.coalesce(f"differing_{v}", F.lit(0))
        return _likeness(F.size(first), F.size(v), F.when(count < 0, anew).otherwise(count)).alias(f"near_{v}")

    return rows.join(found, "doc_id", "left").select(*rows.columns, *map(near, others))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Every text with its passages' digests and those of the document with the next larger id; the last has the first.

    Texts are shuffled once, into ranges of ids; the first text of each range also goes to the range
    before it. Rows without an id are left out; of rows that share one the smallest text counts.
    Partitioned by ``cell``, a range's number.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), whole_text().alias("text")).where("doc_id is not null")
    low, high = texts.agg(F.min("doc_id"), F.max("doc_id")).first()
    low, high = low or 0, high or 0
    placed = texts.select("doc_id", (F.col("doc_id") - low).alias("offset"))
    cell, cells = refine_cells(placed, "offset", F.lit(1), max(1, (high - low).bit_length()), share=512)
    firsts = {r["cell"]: r["first"] for r in placed.groupBy(cell.alias("cell")).agg(F.min("doc_id").alias("first")).collect()}
    starts = [c.start for c in cells]
    lent = [{"first": firsts[b], "before": a} for a, b in zip(starts, starts[1:] + starts[:1])]
    lent = F.broadcast(bounded_rows(docs.sparkSession, lent, "first: bigint, before: bigint"))  # one row per range
    target = lambda cell, borrowed: F.struct(cell.alias("cell"), F.lit(borrowed).alias("borrowed"))
    own = (texts.withColumn("offset", F.col("doc_id") - low).withColumn("own_cell", cell)
           .join(lent, F.col("doc_id") == F.col("first"), "left")
           .withColumn("digests", passage_digests(F.col("text")))
           .select("doc_id", "text", "digests", F.inline(F.filter(
               F.array(target(F.col("own_cell"), False), target(F.col("before"), True)), lambda t: t.cell.isNotNull()))))
    order = Window.partitionBy("cell").orderBy("borrowed", "doc_id", "text")
    row = F.struct("borrowed", "doc_id")
    return (own.withColumn("repeated", row.eqNullSafe(F.lag(row).over(order))).where("NOT repeated")
            .withColumn("next_text", F.lead("text").over(order)).withColumn("next", F.lead("digests").over(order))
            .where("NOT borrowed").select("cell", "doc_id", "text", "next_text", F.col("digests").alias("own"), "next"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, a version whose second half comes from the next document, and compare.

    The edited text replaces the last floor(n / 2) characters by the first as many of the document
    with the next larger id. Null texts count as empty. Rows without an id are left out, and
    rows that repeat an id count once.
    """
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("next_text", F.lit(1), half))
    rows = saved(with_next_text(docs).withColumn("edited_text", edited).select(
        "doc_id", n_chars.cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"),
        "own", passage_digests(F.col("edited_text")).alias("edited"), "next"))
    return add_likeness(rows, ["own", "edited", "next"]).select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"), "near_edited", "near_next")


def fingerprints_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return compare_with_edits(load_table(spark, sf_dir, "documents"))
