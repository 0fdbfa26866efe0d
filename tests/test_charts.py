"""Check chart downsampling and hexagonal binning against brute-force reference implementations."""

from collections import Counter
from fractions import Fraction
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pytest

from quoteloom.operators import line_simplification
from quoteloom.operators.charts import scatter_density
from quoteloom.operators.line_simplification import CANVAS_SIZE, simplify_lines


def shares(values: np.ndarray) -> np.ndarray:
    value_range = np.nanmax(values) - np.nanmin(values)
    return (
        (values - np.nanmin(values)) / value_range if value_range else 0 * values + 0.5
    )


def downsample_lttb(
    times: np.ndarray, values: np.ndarray, max_points: int
) -> list[int]:
    if (n := len(values)) <= max_points:
        return list(range(n))
    x, y = (
        [int(scaled * CANVAS_SIZE) for scaled in shares(axis)]
        for axis in (times, values)
    )
    bucket_edges = [
        1 + k * (n - 2) // (max_points - 2) for k in range(max_points - 1)
    ] + [n]
    selected = [0]
    for start, middle, end in zip(
        bucket_edges, bucket_edges[1:], bucket_edges[2:], strict=False
    ):
        prev = selected[-1]
        avg_dx, avg_dy = (
            Fraction(sum(axis[middle:end]), end - middle) - axis[prev]
            for axis in (x, y)
        )
        areas = [
            abs(avg_dx * (y[k] - y[prev]) - avg_dy * (x[k] - x[prev]))
            for k in range(start, middle)
        ]
        selected.append(start + areas.index(max(areas)))
    return [*selected, n - 1]


def create_lines_df(spark, lines: dict[str, tuple[np.ndarray, np.ndarray]]):
    tables = (
        pa.table(
            {
                "series": [name] * len(values),
                "pos": 10 + np.arange(len(values)),
                "date": pa.array(times * 1_000_000, pa.timestamp("us", "UTC")),
                "value": values.astype(float),
            }
        )
        for name, (times, values) in lines.items()
    )
    return spark.createDataFrame(pa.concat_tables(tables))


@pytest.mark.parametrize(("points", "tasks"), [(3, 1), (40, 7), (150, 3)])
def test_simplify_lines_matches_sequential_lttb(spark, points, tasks):
    rng = np.random.default_rng(0)
    steps = np.arange(3_001)
    lines = {
        "walk": (
            np.sort(rng.integers(0, 10**7, 25_000)),
            rng.normal(size=25_000).cumsum(),
        ),
        "ties": (steps // 9, rng.integers(0, 3, len(steps))),
        "one instant": (0 * steps, rng.random(len(steps))),
        "straight": (steps[:1_025], steps[:1_025]),
        "arc": (steps, steps**2),
        "flat": (steps, 0 * steps),
        **{
            f"{n} points": (steps[:n], rng.random(n))
            for n in (1, 2, points, points + 1)
        },
    }
    result_df = simplify_lines(create_lines_df(spark, lines).repartition(tasks), points)
    assert sorted(
        map(tuple, result_df.select("series", "pos", "value").collect())
    ) == sorted(
        (name, 10 + index, values[index])
        for name, (times, values) in lines.items()
        for index in downsample_lttb(times, values, points)
    )


def test_downsampling_preserves_spike_and_limits_task_output(spark):
    values = np.random.default_rng(1).normal(size=60_000)
    values[:7], values[31_234] = np.nan, 50
    lines_df = create_lines_df(spark, {"noise": (np.arange(len(values)), values)})
    selected = sorted(row.pos - 10 for row in simplify_lines(lines_df, 20).collect())
    assert len(selected) == 20 and selected[0] == 7 and 31_234 in selected

    scaled = line_simplification._scale_to_canvas(
        lines_df.filter("pos >= 17"), 20
    ).toArrow()
    assert (
        sum(map(len, line_simplification._reduce_batches(scaled.to_batches(1_000))))
        < 600
    )


def test_scatter_density_bins_each_point_into_nearest_hexagon(spark):
    rng = np.random.default_rng(2)
    columns = {"a": rng.normal(size=3_000), "b": rng.exponential(size=3_000)}
    columns |= {
        "c": np.where(rng.random(3_000) < 0.2, np.nan, columns["a"] + columns["b"])
    }
    columns |= {"flat": np.full(3_000, 2.0)}
    cells = (cell for cell in product(range(21), range(13)) if sum(cell) % 2 == 0)
    cells = np.array(sorted(cells, key=lambda cell: (cell[0] % 2, cell), reverse=True))

    expected = Counter()
    for x, y in permutations(columns, 2):
        coords = np.column_stack([20 * shares(columns[x]), 12 * shares(columns[y])])
        coords = coords[~np.isnan(coords).any(axis=1)]
        nearest = ((coords[:, None] - cells) ** 2 @ [1, 3]).argmin(axis=1)
        expected.update((x, y, *cell) for cell in cells[nearest].tolist())

    df = spark.createDataFrame(pa.table(columns | {"none": np.full(3_000, np.inf)}))
    actual = scatter_density(df, [*columns, "none"], width=10).collect()
    assert {tuple(row[:4]): row.n for row in actual} == expected
    assert {row.x for row in actual if row.var_x == "flat"} == {2.0}
    assert {row.y for row in actual if (row.var_y, row.cell_y) == ("b", 0)} == {
        columns["b"].min()
    }
