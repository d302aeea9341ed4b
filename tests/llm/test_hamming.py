import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm import definitions, queries
from kerbside.llm.hamming import MultiIndex, nearest_by_hamming, sign_code
from tests.llm import samples
from tests.llm.samples import make_df

CODES_SCHEMA = "vec_id long, code binary"


def brute_force_knn(codes: dict[int, bytes], query_ids, k: int) -> list[tuple]:
    int_codes = {n: int.from_bytes(code, "little") for n, code in codes.items()}
    return [
        (query_id, rank, neighbour_id, distance)
        for query_id in query_ids
        for rank, (distance, neighbour_id) in enumerate(
            sorted(
                ((int_codes[query_id] ^ v).bit_count(), n)
                for n, v in int_codes.items()
                if n != query_id
            ),
            start=1,
        )
        if rank <= k
    ]


@pytest.mark.parametrize(
    ("n_codes", "n_bytes"), [(1, 1), (3, 8), (300, 1), (700, 8), (200, 17)]
)
def test_multi_index_matches_brute_force(n_codes, n_bytes):
    codes = np.random.default_rng(n_codes).integers(
        0, 256, (n_codes, n_bytes), np.uint8
    )
    query_ids = np.arange(min(n_codes, 40))
    actual = zip(*MultiIndex(codes).nearest(codes[query_ids], 7, skipped=query_ids))
    expected = brute_force_knn(
        dict(enumerate(map(bytes, codes))), query_ids.tolist(), 7
    )
    assert list(actual) == [
        (query_id, neighbour_id, distance)
        for query_id, _, neighbour_id, distance in expected
    ]


def test_query_matches_reference_sql(spark):
    actual = queries.hamming_neighbours(spark, samples.get_sample_folder()).collect()
    assert sorted(actual) == samples.run_sql(
        definitions.HAMMING_NEIGHBOURS, "embeddings"
    )


def test_matches_brute_force_with_many_tiles_and_skewed_codes(spark):
    rng = random.Random(4)
    codes = {n: b"hot!" if n % 3 == 0 else rng.randbytes(4) for n in range(900)}
    codes_df = make_df(spark, list(codes.items()), CODES_SCHEMA)
    neighbours_df = nearest_by_hamming(
        codes_df, codes_df.filter("vec_id % 5 = 0"), 4, tile_codes=100
    )
    assert sorted(neighbours_df.collect()) == brute_force_knn(
        codes, range(0, 900, 5), 4
    )


def test_handles_edge_case_codes(spark):
    codes = {1: b"", 2: b"\xff", 3: b"\xff\xff\xff", -4: b"\x01\x00"}
    edge_cases = [*codes.items(), (2, b"\xff"), (5, None), (None, b"\x00")]
    codes_df = samples.add_colliding_columns(
        make_df(spark, edge_cases, CODES_SCHEMA)
    ).withColumn("distance", F.lit("old"))
    actual = nearest_by_hamming(codes_df, codes_df, 10).collect()
    assert sorted(actual) == brute_force_knn(codes, sorted(codes), 10)
    assert nearest_by_hamming(codes_df.limit(0), codes_df, 10).isEmpty()


def test_sign_code_packs_bits_and_returns_null_for_invalid_vectors(spark):
    vectors = [[1.0, -1.0, 0.0, 2.0] * 2 + [3.0], [], None, [1.0, None], [math.nan]]
    vectors_df = make_df(
        spark, [(vector,) for vector in vectors], "vector array<float>"
    )
    codes = [row[0] for row in vectors_df.select(sign_code(F.col("vector"))).collect()]
    assert codes == [bytes([0b10011001, 0b10000000]), None, None, None, None]
