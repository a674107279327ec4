from pyspark.sql import functions as F

from voltmart.operators.name_matching import close_names, display_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_finds_every_pair_within_two_edits(spark):
    made = spark.range(400).select(
        F.concat(*[F.substring(F.lit("ABé1 "), (F.pmod(F.xxhash64("id", F.lit(k)), F.lit(5)) + 1).cast("int"), 1) for k in range(9)]).alias("text"),
        F.pmod(F.xxhash64("id"), F.lit(10)).cast("int").alias("n"),
    ).select(F.substring("text", F.lit(1), F.col("n")).alias("name"), (F.col("n") % 2).alias("side")).collect()
    names, known = ({r.name for r in made if r.side == side} for side in (0, 1))
    form = lambda t: " ".join(t.upper().split())
    digits = lambda t: [c for c in t if c.isdigit()]
    wanted = {(a, b, edits(form(a), form(b))) for a in names for b in known if digits(a) == digits(b)}
    wanted = {w for w in wanted if w[2] <= 2}
    as_table = lambda values: spark.createDataFrame([(v,) for v in [*values, None]], "name string")
    assert {tuple(r) for r in close_names(as_table(names), as_table(known)).collect()} == wanted and len(wanted) > 100


def test_best_alias_first(spark):
    listed = [("Harbor Light", 3), ("HARBOR LIGHT", 2), ("HARBR LIGHT", 1), ("PUD 1", 1), ("PUD 2", 5), ("", 1)]
    aliases = [("HARBOR LIGHT", "Upper"), ("Harbor Light", "Mixed"), ("PUD 1", "First")]
    found = display_names(
        spark.createDataFrame(listed, "ProviderName string, ListedRows long"),
        spark.createDataFrame(aliases, "utility_name string, short_name string"),
    )
    assert {tuple(r) for r in found.collect()} == {
        ("Harbor Light", "Harbor Light", "Mixed", 0, 3), ("HARBOR LIGHT", "HARBOR LIGHT", "Upper", 0, 2),
        ("HARBR LIGHT", "HARBOR LIGHT", "Upper", 1, 1), ("PUD 1", "PUD 1", "First", 0, 1), ("PUD 2", None, "PUD 2", None, 5), ("", None, "", None, 1),
    }
