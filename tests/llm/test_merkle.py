"""Merkle proofs against a tree built level by level in plain Python.  All rows are made up for the tests."""

from hashlib import sha256

from pyspark.sql import functions as F

from tradeflows.llm.merkle import fold_proof, merkle_proofs, proof_siblings, row_digest
from tradeflows.llm.places import with_places


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(nodes):
    """Root, and the siblings of each node from the bottom up."""
    at, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, place in enumerate(at):
            run = nodes[place // 16 * 16:place // 16 * 16 + 16]
            siblings[k] += run[:place % 16] + run[place % 16 + 1:]
            at[k] = place // 16
        nodes = [digest("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], siblings


# 'tree', 'node' and 'place' are names that the operator uses itself.
SCHEMA = "id long, kind string, leaf string, tree int, node string, place long"


def check(spark, sizes):
    rows = [(k, kind, digest(f"{kind}/{k}"), k, None, 7) for kind, size in sizes.items() for k in range(size)]
    proved = merkle_proofs(spark.createDataFrame(rows, SCHEMA).repartition(5), "leaf", "kind", "id")
    assert proved.columns == [*SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", "), "subroot", "root", "proof"]
    found = {(row.kind, row.id): row for row in proved.select(
        "*", fold_proof(F.col("leaf"), F.col("proof")).alias("folded"), fold_proof(F.sha2("leaf", 256), F.col("proof")).alias("changed"),
        proof_siblings(F.col("proof")).alias("siblings")).drop("proof").collect()}
    assert len(found) == len(rows)
    kinds = sorted(sizes, key=lambda kind: (kind is not None, (kind or "").encode()))
    subtrees = {kind: tree([digest(f"{kind}/{k}") for k in range(sizes[kind])]) for kind in kinds}
    root, above = tree([subtrees[kind][0] for kind in kinds])
    for number, kind in enumerate(kinds):
        for k in range(sizes[kind]):
            row = found[kind, k]
            assert (row.subroot, row.root, row.folded, row.place) == (subtrees[kind][0], root, root, 7)
            assert row.siblings == "".join(subtrees[kind][1][k] + above[number]) and row.changed != root


def test_proofs_of_trees_of_one_and_of_many_blocks(spark):
    check(spark, {None: 1, "": 16, "a": 17, "B": 4096, "é": 4097, "long": 8200, "one": 1})


def test_proofs_of_a_single_row_and_of_many_groups(spark):
    check(spark, {"only": 1})
    check(spark, {f"g{k}": 1 + k % 3 for k in range(40)})


def test_no_rows_give_no_proofs(spark):
    assert merkle_proofs(spark.createDataFrame([], SCHEMA), "leaf", "kind", "id").count() == 0


def test_repeated_rows_and_null_keys_get_valid_proofs(spark):
    rows = [(1, "a", digest("x"), 1, None, 1)] * 3 + [(None, "a", digest("y"), 1, None, 1), (None, None, digest("z"), 1, None, 1)]
    proved = merkle_proofs(spark.createDataFrame(rows, SCHEMA), "leaf", "kind", "id")
    assert proved.where(fold_proof(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 5


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = [("a", None, 12), ("", "-", 12), ("é:", "", None), (None, None, None), ("a", "", 12), ("", "a", 12)]
    found = spark.createDataFrame(rows, "x string, y string, n int").select(row_digest("x", "y", "n").alias("d")).collect()

    def written(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    assert [row.d for row in found] == [digest("".join(map(written, row))) for row in rows]
    assert len({row.d for row in found}) == len(rows)


def test_places_count_from_zero_in_each_group(spark):
    rows = [(k * 7 % 101, None if k % 3 == 0 else f"g{k % 3}") for k in range(101)]
    placed = with_places(spark.createDataFrame(rows, "id long, kind string").repartition(7), ["kind"], ["id"]).collect()
    for kind in (None, "g1", "g2"):
        ids = sorted(key for key, name in rows if name == kind)
        assert {row.id: row.place for row in placed if row.kind == kind} == {key: place for place, key in enumerate(ids)}
