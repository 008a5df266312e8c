import pytest

from bidlane.__main__ import find_jobs, main


def test_prints_result_by_default(spark, small_data, capsys):
    main(["parse_review_fields", small_data])
    assert "helpful_votes" in capsys.readouterr().out


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(find_jobs()) <= set(capsys.readouterr().out.split())
