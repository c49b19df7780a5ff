"""Small synthetic test tables, each with edge-case rows and a hot key covering a third of its rows."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

FEATURES = [f"f{number:02d}" for number in range(32)]
WIDTH = 3600
NAN, INF = float("nan"), float("inf")
_START_MICROS = 1_741_000_000_000_000


def write_tables(output_dir, tables):
    output_dir.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_all_tables():
    factories = (
        wide_samples,
        csv_lines,
        mixed_records,
        score_log,
        voter_scores,
        grid_log,
    )
    return make_sample_tables() | {factory.__name__: factory() for factory in factories}


def frame(spark, x, labels, ids=None, split="train"):
    """Build a DataFrame with each matrix row stored in the ``features`` array column."""
    ids = np.arange(len(x)) * 3 - 40 if ids is None else ids
    columns = {
        "split": [split] * len(x),
        "sample_id": ids,
        "label": np.asarray(labels, np.int32),
        "features": list(x),
    }
    return spark.createDataFrame(pa.table(columns))


def planted(n_rows, n_features, seed=0):
    """Generate standard normal features and noisy binary labels that depend on the first three."""
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((n_rows, n_features))
    return x, (
        x[:, 0] + x[:, 1] - x[:, 2] + 0.5 * rng.standard_normal(n_rows) > 0.4
    ).astype(np.int32)


def make_separated_classes(n_rows, n_features):
    """Generate ``planted`` data with the classes separated so that the signal lies along a leading principal axis."""
    x, y = planted(n_rows, n_features)
    x[:, :3] += y[:, None] * [1, 1, -1]
    return x, y


def _random_ids(rng, n_rows):
    return rng.permutation(np.cumsum(rng.integers(1, 4, n_rows)) + 10**10)


def _skewed_keys(rng, n_rows, n_keys):
    return np.where(
        rng.random(n_rows) < 1 / 3, 7, 100 + rng.integers(n_keys, size=n_rows)
    )


def _random_timestamps(rng, n_rows, step=1):
    micros = (
        _START_MICROS + rng.integers(3 * 86_400 // step, size=n_rows) * step * 10**6
    )
    return pa.array(micros, pa.timestamp("us", "UTC"), mask=rng.random(n_rows) < 0.05)


def _inject_edge_cases(rng, values, edge_cases, fraction=0.04):
    return [
        edge_cases[rng.integers(len(edge_cases))] if rng.random() < fraction else v
        for v in values.tolist()
    ]


def make_sample_tables(seed=1):
    rng = np.random.default_rng(seed)
    mixing = rng.standard_normal((6, 32)) * 0.6
    control = rng.standard_normal(32)

    def make_split(n_rows, shift):
        z = rng.standard_normal((n_rows, 6)) @ mixing + rng.standard_normal(
            (n_rows, 32)
        )
        labels = z[:, 0] + z[:, 1] - z[:, 2] + rng.standard_normal(n_rows) > 0.6
        z = z * (1 + shift) + shift
        z[-n_rows // 10 :] = control
        x = np.sinh(z)
        x[:, 23], x[:, 24] = 5000 + z[:, 23], np.floor(np.maximum(z[:, 24], 0))
        x[:, 28], x[:, 29] = z[:, 28] > 1, z[:, 29] / 1e4
        x[:, 30], x[:, 31] = shift * (z[:, 30] - control[30]), 0.3
        cells = x.astype(object)
        cells[0, 3], cells[1, 4], cells[2, 5], cells[2, 6], cells[3, 30] = (
            None,
            NAN,
            INF,
            -INF,
            -0.0,
        )
        columns = {
            "sample_id": _random_ids(rng, n_rows),
            "batch_id": _skewed_keys(rng, n_rows, 4),
        }
        return (
            columns,
            {
                name: pa.array(cells[:, i], pa.float64())
                for i, name in enumerate(FEATURES)
            },
            labels,
        )

    keys, features, labels = make_split(400, 0.0)
    train = pa.table(
        keys
        | features
        | {
            "label": pa.array(
                _inject_edge_cases(rng, labels * 1, [None, -1, 2]), pa.int32()
            )
        }
    )
    keys, features, _ = make_split(60, 0.0)
    in_domain = pa.table(
        keys
        | {"measured_at": _random_timestamps(rng, 60), "id": ["tag", None] * 30}
        | features
    )
    keys, features, _ = make_split(150, 0.3)
    extra_columns = {
        "measured_at": _random_timestamps(rng, 150),
        "probe_temp": [None, NAN, 1.5] * 50,
    }
    cross_domain = pa.table(keys | dict(reversed(features.items())) | extra_columns)
    return {
        "train_samples": train,
        "in_domain_samples": in_domain,
        "cross_domain_samples": cross_domain,
    }


def wide_samples(n_rows=200):
    rng = np.random.default_rng(2)
    splits = rng.choice(
        ["train", "in_domain", "cross_domain"], n_rows, p=[0.7, 0.1, 0.2]
    )
    latent = rng.standard_normal((n_rows, 5))
    latent[:, 0] *= 2
    rates = np.exp(
        latent @ rng.standard_normal((5, WIDTH)) * 0.15
        + 0.3 * (splits == "cross_domain")[:, None]
    )
    x = rng.poisson(rates).astype(float)
    x[:, 10:20], x[:, 20:25], x[:, 30] = (
        4,
        x[:, 20:25] * (splits == "cross_domain")[:, None],
        x[:, 31],
    )
    x[:, 40], x[11] = x[:, 40] * -1e9, x[12]
    rows = x.tolist()
    rows[0], rows[1], rows[2], rows[3] = None, [], rows[2][:700], [*rows[3], 1.0]
    rows[4][5], rows[5][6], rows[6][7] = None, NAN, INF
    labels = _inject_edge_cases(
        rng, (latent[:, 0] + 0.6 * rng.standard_normal(n_rows) > 0.3) * 1, [None, -1]
    )
    return pa.table(
        {
            "sample_id": _random_ids(rng, n_rows),
            "batch_id": _skewed_keys(rng, n_rows, 3),
            "split": splits,
            "label": pa.array(labels, pa.int32()),
            "features": pa.array(rows, pa.list_(pa.float32())),
        }
    )


def csv_lines():
    rng = np.random.default_rng(3)

    def random_fields():
        return [repr(value) for value in rng.standard_normal(32).tolist()]

    # The malformed lines below are synthetic cases that exercise the parser.
    edge_numbers = [" 7.\t", '"1.2E-03"', "+.5", "-Infinity", "1e999"]
    edge_cases = [
        *edge_numbers,
        "NA",
        " NA",
        "0x1p3",
        "1d",
        "\N{ARABIC-INDIC DIGIT ONE}",
        '"a,""b"',
        'a"b',
        "1,2",
    ]
    padded_header = "\N{BYTE ORDER MARK}" + ",".join([*FEATURES, " label "])
    reversed_header = ",".join(["y", *(f'"{name}"' for name in reversed(FEATURES))])
    files = [
        [
            "",
            " \t",
            padded_header,
            *(
                ",".join([*random_fields(), label])
                for label in ["0", "1.0", "2", "", "-0"] * 8
            ),
        ],
        [
            reversed_header,
            *(",".join(["1", *random_fields()[1:], field]) for field in edge_cases),
        ],
        [
            ",".join(["ID", *FEATURES, "f00", "y", "label"]),
            ",".join(["a", *random_fields(), "junk", "1", "0"]),
            "b,1",
            "",
        ],
        [
            "F00,f01,label,flag,big,gap,",
            "1,2,1,True,9223372036854775807,1,",
            "+3, 4 ,0,false,9223372036854775808,,",
        ],
        ['a,"b', "1,2"],
        ["only,a,header"],
        ["  "],
        ["note,y", '"' + 'long, ""text"" ' * 4000 + '",1', "\\,0"],
    ]
    rows = [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines)
    ]
    shuffled = [rows[i] for i in rng.permutation(len(rows))]
    return pa.table(dict(zip(("file_id", "line_no", "line_text"), zip(*shuffled))))


def mixed_records(n_rows=240):
    rng = np.random.default_rng(4)
    latent = rng.standard_normal(n_rows)

    def string_column(*choices):
        return pa.array(
            [choices[i] for i in rng.integers(len(choices), size=n_rows)], pa.string()
        )

    def float_column(values, *edge_cases):
        return pa.array(
            _inject_edge_cases(rng, values, [None, NAN, *edge_cases], 0.15),
            pa.float64(),
        )

    table = pa.table(
        {
            "station": string_column(*(f"s{i}" for i in range(30))),
            "grade": string_column(
                "a",
                "A",
                " a",
                "",
                "NA",
                "<NA>",
                None,
                "\xe9",
                "e\u0301",
                "\U0001f600",
                "\uff5a",
            ),
            "device_tag": string_column("x", "y", None),
            "collected_on": string_column("2025-03-03", "03/03/2025"),
            "remark": string_column(None, 'said "ok"\nthen left', "z" * 5000),
            "verified": _inject_edge_cases(rng, latent > 0, [None]),
            "mass": float_column(np.around(40 + 9 * latent, 1)),
            "extent": float_column(100 + 15 * latent + 8 * rng.standard_normal(n_rows)),
            "intensity": float_column(np.exp(rng.standard_normal(n_rows))),
            "tilt": float_column(rng.standard_normal(n_rows), INF, -INF, -0.0, 0.0),
            "clock_hz": float_column(1e7 + latent + rng.standard_normal(n_rows)),
            "residue": [1.5, 2.5, *[None] * (n_rows - 2)],
            "gain": float_column(np.full(n_rows, 0.1)),
            "spare": float_column(np.full(n_rows, NAN)),
            "pulses": _inject_edge_cases(rng, rng.poisson(2, n_rows), [None]),
            "stage_no": rng.integers(31, size=n_rows, dtype=np.int32),
            "label": pa.array(
                _inject_edge_cases(rng, (latent > 0.5) * 1, [None, None, None, -1]),
                pa.int32(),
            ),
        }
    )
    table = table.take(
        np.concatenate([np.arange(n_rows), np.full(n_rows // 2, 9), [5, 6, 6]])
    )
    nulls_and_nans = pa.array(
        [None, NAN] * (len(table) // 2) + [None] * (len(table) % 2), pa.float64()
    )
    table = table.set_column(
        table.schema.get_field_index("spare"), "spare", nulls_and_nans
    )
    return table.add_column(0, "row_id", pa.array(_random_ids(rng, len(table))))


def _add_duplicates(rng, table):
    return table.take(
        np.concatenate(
            [np.arange(len(table)), rng.integers(len(table), size=len(table) // 10)]
        )
    )


def score_log(n_rows=1500):
    rng = np.random.default_rng(5)
    runs = _skewed_keys(rng, n_rows, 8)
    labels = rng.integers(2, size=n_rows)
    scores = np.around(
        np.clip(0.4 + 0.2 * labels + 0.3 * rng.standard_normal(n_rows), 0, 1), 2
    )
    labels[runs == 100], labels[runs == 101], scores[runs == 102] = 0, 1, 0.3
    scores = np.where(
        runs == 103,
        1 - 1e-9 * rng.random(n_rows),
        np.where(runs == 104, 1 - scores, scores),
    )
    runs[0] = 999
    columns = {
        "score_id": _random_ids(rng, n_rows),
        "run_id": runs,
        "repeat_no": rng.integers(3, size=n_rows, dtype=np.int32),
        "fold": rng.integers(5, size=n_rows, dtype=np.int32),
        "label": pa.array(_inject_edge_cases(rng, labels, [None, -1, 2]), pa.int32()),
        "probability": _inject_edge_cases(rng, scores, [None, NAN, -0.1, 1.5, -0.0]),
        "scored_at": _random_timestamps(rng, n_rows),
    }
    return _add_duplicates(rng, pa.table(columns))


def voter_scores(n_rows=900):
    rng = np.random.default_rng(6)
    runs = _skewed_keys(rng, n_rows, 6)
    labels = rng.integers(2, size=n_rows)
    margins = labels - 0.5 + rng.standard_normal((4, n_rows))
    labels[runs == 100], margins[3, runs == 101] = 1, 0.25
    margins[3] = np.where(
        runs == 102,
        margins[3] * 1e4,
        np.where(runs == 103, margins[3] + 20 * labels, margins[3]),
    )
    runs[:3], labels[:3] = [998, 999, 999], [1, 0, 1]
    probs = [
        _inject_edge_cases(rng, 1 / (1 + np.exp(-margin)), [None, NAN, -1.0], 0.01)
        for margin in margins[:3]
    ]
    return pa.table(
        {
            "example_id": _random_ids(rng, n_rows),
            "run_id": runs,
            "fold": rng.integers(5, size=n_rows, dtype=np.int32),
            "label": pa.array(_inject_edge_cases(rng, labels, [None, 2]), pa.int32()),
            **dict(zip(("p_lr", "p_svm", "p_boost"), probs)),
            "margin": _inject_edge_cases(rng, margins[3], [None, NAN, INF]),
        }
    )


def grid_log(n_rows=200):
    rng = np.random.default_rng(7)
    # Synthetic error messages covering every character that needs CSV escaping.
    errors = [None, "", "NA", " padded ", 'a "b", c\\', "one\ntwo\r\nthree\rfour\n"]
    errors += ['"', '""', '\\"', "#\xe9\u0301\t", "\r"]

    def random_column(*values, dtype=pa.string()):
        return pa.array(
            [values[i] for i in rng.integers(len(values), size=n_rows)], dtype
        )

    columns = {
        "attempt_id": _random_ids(rng, n_rows),
        "search_id": _skewed_keys(rng, n_rows, 12),
        "cell_no": rng.integers(6, size=n_rows, dtype=np.int32),
        "dim_method": random_column(None, "pca", "none"),
        "clf_method": random_column(None, "lr"),
        "voters": random_column(None, "lr,xgb"),
        "spca_k": random_column(1500, 2000, dtype=pa.int32()),
        "n_components": random_column(60, 80, dtype=pa.int32()),
        "random_state": random_column(42, dtype=pa.int32()),
        "acc_no_leak": random_column(None, NAN, 0.7006, 0.65, dtype=pa.float64()),
        "auc_no_leak": random_column(
            None, NAN, 0.7595, 0.8, 0.81, 0.6, dtype=pa.float64()
        ),
        "returncode": random_column(0, 0, 0, 1, -9, dtype=pa.int32()),
        "duration_sec": rng.random(n_rows) * 1e-5,
        "stderr_tail": random_column(*errors),
        "finished_at": _random_timestamps(rng, n_rows, step=86_400),
    }
    return _add_duplicates(rng, pa.table(columns))
