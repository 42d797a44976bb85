import numpy as np
import pyarrow as pa
import pytest

from tallycast.batches import SLICE_LENGTH, sum_over_batches, to_matrix


def test_to_matrix_aligns_rows_left_or_right():
    list_array = pa.array([[9.0], [1.0, None], None, [2.0, 3.0, 4.0]]).slice(1)
    nan_row = [np.nan] * 3
    np.testing.assert_equal(
        to_matrix(list_array, 3), [[1, np.nan, np.nan], nan_row, [2, 3, 4]]
    )
    np.testing.assert_equal(
        to_matrix(list_array, 3, align_right=True),
        [[np.nan, 1, np.nan], nan_row, [2, 3, 4]],
    )


@pytest.mark.parametrize(
    ("n_rows", "shape"),
    [(0, (2, 3)), (2000, (SLICE_LENGTH,)), (2000, (5, SLICE_LENGTH + 1))],
)
def test_sum_over_batches_adds_elementwise_across_partitions(spark, n_rows, shape):
    per_row = np.arange(np.prod(shape)).reshape(shape)
    total = sum_over_batches(
        spark.range(n_rows, numPartitions=3), lambda batch: len(batch) * per_row, shape
    )
    np.testing.assert_equal(total, n_rows * per_row)
