"""Every query of the library against its expected-result SQL, run by DuckDB."""

import math
import os
from collections import Counter

import duckdb
import pytest

from seasonbook.plans import allstar_pay, careers, exports, payroll_levels, payrolls, references, runs_saved, season_store
from seasonbook.plans import first_last_teams as flt
from seasonbook.plans import hof_allstar as hof
from seasonbook.plans import pitching_seasons as ps
from seasonbook.plans import profiling as prof
from seasonbook.plans import salary_by_role as sal
from seasonbook.plans import top_pitchers as top
from seasonbook.plans import validation as val
from seasonbook.sources.tables import SEASON_TABLES

CASES = {
    "report_csv_folder_export": (exports.report_csv_folder_export, sal.AVERAGE_SALARIES_SQL),
    "report_single_csv_publish": (exports.report_single_csv_publish, flt.RANKINGS_SQL),
    "published_report_typed_read": (exports.published_report_typed_read, sal.AVERAGE_SALARIES_SQL),
    "appearance_roles": (sal.appearance_roles_job, sal.APPEARANCE_ROLES_SQL),
    "salary_role_pairs": (sal.salary_role_pairs_job, sal.SALARY_ROLE_PAIRS_SQL),
    "salary_means_by_year_role": (sal.salary_means_by_year_role_job, sal.SALARY_MEANS_BY_YEAR_ROLE_SQL),
    "salary_by_role_report": (sal.salary_by_role_report, sal.AVERAGE_SALARIES_SQL),
    "inducted_rows": (hof.inducted_rows_job, hof.INDUCTED_ROWS_SQL),
    "induction_years": (hof.induction_years_job, hof.INDUCTION_YEARS_SQL),
    "allstar_played_rows": (hof.allstar_played_rows_job, hof.ALLSTAR_PLAYED_ROWS_SQL),
    "allstar_year_era": (hof.allstar_year_era_job, hof.ALLSTAR_YEAR_ERA_SQL),
    "inductee_allstar_counts": (hof.inductee_allstar_counts_job, hof.INDUCTEE_ALLSTAR_COUNTS_SQL),
    "hof_allstar_pitchers_report": (hof.hof_allstar_pitchers_report, hof.HALL_OF_FAME_ALLSTAR_PITCHERS_SQL),
    "complete_pitching_rows": (top.complete_pitching_rows_job, top.COMPLETE_PITCHING_ROWS_SQL),
    "complete_post_rows": (top.complete_post_rows_job, top.COMPLETE_POST_ROWS_SQL),
    "postseason_stints_distinct": (top.postseason_stints_distinct_job, top.POSTSEASON_STINTS_DISTINCT_SQL),
    "eligible_regular_rows": (top.eligible_regular_rows_job, top.ELIGIBLE_REGULAR_ROWS_SQL),
    "regular_pitcher_metrics": (top.regular_pitcher_metrics_job, top.REGULAR_PITCHER_METRICS_SQL),
    "post_pitcher_metrics": (top.post_pitcher_metrics_job, top.POST_PITCHER_METRICS_SQL),
    "pitcher_year_rank": (top.pitcher_year_rank_job, top.PITCHER_YEAR_RANK_SQL),
    "top10_regular_pitchers": (top.top10_regular_pitchers_job, top.TOP10_REGULAR_PITCHERS_SQL),
    "top_cohort_means": (top.top_cohort_means_job, top.TOP_COHORT_MEANS_SQL),
    "top_pitchers_report": (top.top_pitchers_report, top.TOP_PITCHERS_SQL),
    "ranked_teams_rows": (flt.ranked_teams_rows_job, flt.RANKED_TEAMS_ROWS_SQL),
    "year_last_rank": (flt.year_last_rank_job, flt.YEAR_LAST_RANK_SQL),
    "first_place_teams": (flt.first_place_teams_job, flt.FIRST_PLACE_TEAMS_SQL),
    "last_place_teams": (flt.last_place_teams_job, flt.LAST_PLACE_TEAMS_SQL),
    "first_last_teams_report": (flt.first_last_teams_report, flt.RANKINGS_SQL),
    "null_counts_by_column": (prof.null_counts_by_column_job, prof.NULL_COUNTS_BY_COLUMN_SQL),
    "table_row_counts": (prof.table_row_counts_job, prof.TABLE_ROW_COUNTS_SQL),
    "duplicate_team_seasons": (prof.duplicate_team_seasons_job, prof.DUPLICATE_TEAM_SEASONS_SQL),
    "duplicate_pitching_stints": (prof.duplicate_pitching_stints_job, prof.DUPLICATE_PITCHING_STINTS_SQL),
    "distinct_player_seasons": (prof.distinct_player_seasons_job, prof.DISTINCT_PLAYER_SEASONS_SQL),
    "validate_salary_by_role": (val.validate_salary_by_role, val.VALIDATE_SALARY_BY_ROLE_SQL),
    "validate_hof_allstar_pitchers": (val.validate_hof_allstar_pitchers, val.VALIDATE_HOF_ALLSTAR_PITCHERS_SQL),
    "validate_top_pitchers": (val.validate_top_pitchers, val.VALIDATE_TOP_PITCHERS_SQL),
    "validate_first_last_teams": (val.validate_first_last_teams, val.VALIDATE_FIRST_LAST_TEAMS_SQL),
    "validate_all_reports": (val.validate_all_reports, val.VALIDATE_ALL_REPORTS_SQL),
    "published_reports_recheck": (val.published_reports_recheck, val.PUBLISHED_REPORTS_RECHECK_SQL),
    "pitcher_season_totals": (ps.pitcher_season_totals_job, ps.PITCHER_SEASON_TOTALS_SQL),
    "feed_latest_lines": (ps.feed_latest_lines_job, ps.FEED_LATEST_LINES_SQL),
    "player_career_summary": (careers.player_career_summary_job, careers.PLAYER_CAREER_SUMMARY_SQL),
    "team_payroll_results": (payrolls.team_payroll_results_job, payrolls.TEAM_PAYROLL_RESULTS_SQL),
    "unmatched_source_rows": (references.unmatched_source_rows_job, references.UNMATCHED_SOURCE_ROWS_SQL),
    "role_salary_distribution": (payrolls.role_salary_distribution_job, payrolls.ROLE_SALARY_DISTRIBUTION_SQL),
    "allstar_pay_change": (allstar_pay.allstar_pay_change_job, allstar_pay.ALLSTAR_PAY_CHANGE_SQL),
    "payroll_breakdown": (payroll_levels.payroll_breakdown_job, payroll_levels.PAYROLL_BREAKDOWN_SQL),
    "career_runs_saved": (runs_saved.career_runs_saved_job, runs_saved.CAREER_RUNS_SAVED_SQL),
    "season_tables_load": (season_store.season_tables_load, season_store.SEASON_TABLES_LOAD_SQL),
}


def normal(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.9g}")
    return value


def bag(rows):
    return Counter(tuple(normal(v) for v in row) for row in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for name in SEASON_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, scale, name):
    folder, con = scale
    job, sql = CASES[name]
    df = job(spark, folder)
    result = con.execute(sql)
    assert df.columns == [d[0] for d in result.description]
    got = [tuple(r) for r in df.collect()]
    expected = result.fetchall()
    assert len(got) == len(expected)
    assert bag(got) == bag(expected)
