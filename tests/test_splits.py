from collections import Counter

from dealcast.operators import splits
from dealcast.queries import training
from dealcast.schema import LABEL, TRAINING_ROWS_SCHEMA
from tests.building import make_df
from tests.comparing import assert_rows


def assert_balanced_folds(label_fold_pairs):
    fold_sizes = Counter(label_fold_pairs)
    for label in (0, 1):
        counts = [fold_sizes[label, fold] for fold in range(3)]
        assert min(counts) > 0 and max(counts) - min(counts) <= 1


def test_stratified_folds_are_balanced_randomized_and_independent_of_partitioning(
    spark, small_data
):
    folds_df = training.stratified_folds(spark, small_data)
    rows = sorted(folds_df.collect())
    assert len(rows) == training.class_weights(spark, small_data).count()
    assert_balanced_folds((row[LABEL], row.fold) for row in rows)
    offset_counts = Counter((b.fold - a.fold) % 3 for a, b in zip(rows, rows[1:]))
    assert min(offset_counts[offset] for offset in range(3)) > len(rows) / 4

    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        assert_rows(
            splits.assign_stratified_folds(folds_df.drop("fold").repartition(5)), rows
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_grouped_folds_assign_each_company_to_one_fold(spark, small_data):
    fold_by_company, label_by_company = {}, Counter()
    for row in training.company_grouped_folds(spark, small_data).collect():
        assert fold_by_company.setdefault(row.orgnr, row.fold) == row.fold
        label_by_company[row.orgnr] |= row[LABEL]
    assert None in fold_by_company
    assert_balanced_folds(
        (label_by_company[orgnr], fold) for orgnr, fold in fold_by_company.items()
    )


def test_empty_splits_are_reported_with_warning(spark, tmp_path, caplog):
    training_df = make_df(
        spark, TRAINING_ROWS_SCHEMA, [{"fiscal_year": 2020, LABEL: 1}]
    )
    training_df.write.parquet(str(tmp_path / "training_rows.parquet"))
    assert_rows(
        training.time_split_balance(spark, str(tmp_path)),
        [
            ("train", 1, 1, 0, 0, 1.0, False),
            *((split, 0, 0, 0, 0, None, True) for split in ("test", "neither")),
        ],
    )
    assert "no positive" in caplog.text
