import pytest

from ledgerfold.plans import credit
from tests.oracle import assert_matches_sql

CASES = [
    (credit.applicant_base_features, credit.APPLICANT_BASE_FEATURES_SQL),
    (credit.bureau_loan_features, credit.BUREAU_LOAN_FEATURES_SQL),
    (credit.bureau_month_status_features, credit.BUREAU_MONTH_STATUS_FEATURES_SQL),
    (credit.prior_application_features, credit.PRIOR_APPLICATION_FEATURES_SQL),
    (credit.balance_month_features, credit.BALANCE_MONTH_FEATURES_SQL),
    (credit.instalment_payment_features, credit.INSTALMENT_PAYMENT_FEATURES_SQL),
    (credit.instalment_lateness_trend, credit.INSTALMENT_LATENESS_TREND_SQL),
    (credit.credit_key_coverage, credit.CREDIT_KEY_COVERAGE_SQL),
    (credit.balance_status_counts, credit.BALANCE_STATUS_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_credit_matches_sql(spark, request, job, sql, folder):
    d = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, d), sql, d)


def test_feature_matrix_one_row_per_applicant(spark, sf_dir):
    m = credit.applicant_feature_matrix(spark, sf_dir)
    n = m.count()
    assert n == m.select("sk_id_curr").distinct().count()
    assert "bur_all_loans" in m.columns and "ins_dpd_slope" in m.columns
