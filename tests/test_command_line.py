import pandas as pd
import pytest

from foldspar.__main__ import main


def test_runs_job_with_parameters_and_writes_result(spark, tiny_dir, tmp_path):
    main(
        [
            "validation_splits",
            tiny_dir,
            "--set",
            "folds=3",
            "--set",
            "repeats=2",
            "--result",
            str(tmp_path / "rows"),
        ]
    )
    result = pd.read_parquet(tmp_path / "rows")
    assert set(result.stratified_fold) == {0, 1, 2} and len(result.held_out[0]) == 2


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["nonsense", "data"], "there is no job"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err
