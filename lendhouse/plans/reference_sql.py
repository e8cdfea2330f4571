"""DuckDB SQL that states what each query returns, used to test the Spark plans.

Each constant is named after the query it checks and runs over views named
after the feeds (``borrowers``, ``applications`` ...). The shared
``WAREHOUSE_VIEWS`` common table expressions derive the validated feeds, the
detail store and the type 2 histories the way the query definitions state
them, independently of the Spark operators. Rounded means and rates are
computed in integer cents, half-up, so no floating point is involved.
"""

from __future__ import annotations

OPEN = "TIMESTAMP '9999-12-31 23:59:59'"


def _r(cents: str, n: str) -> str:
    """Half-up rounded ``cents / n / 100`` as DECIMAL(38,2); null when n is 0."""
    return (f"CASE WHEN ({n}) > 0 THEN CAST(CAST(sign({cents}) * ((2 * abs({cents}) + ({n})) // (2 * ({n}))) "
            f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END")


def _cents(x: str) -> str:
    """Sum of a 2-place decimal (or integer) column in hundredths, as HUGEINT."""
    return f"CAST(sum({x}) * 100 AS HUGEINT)"


def _first(table: str, key: str, cols: str) -> str:
    return (f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY load_dttm) AS rn "
            f"FROM {table} WHERE reason IS NULL) WHERE rn = 1")


def _differs(attrs: list[str], a: str, b: str) -> str:
    return " OR ".join(f"{a}.{x} IS DISTINCT FROM {b}.{x}" for x in attrs)


BORROWER_ATTRS = ["fullname", "dateofbirth", "email", "phone", "registrationdate", "jobcategoryid",
                  "creditscoreid"]
_B = ", ".join(BORROWER_ATTRS)

WAREHOUSE_VIEWS = f"""
lt_v AS (SELECT *, CASE WHEN NOT coalesce(length(typename) > 0, false) THEN 'empty_payload' END AS reason
         FROM (SELECT DISTINCT * FROM loan_types)),
jc_v AS (SELECT *, CASE WHEN NOT coalesce(length(categoryname) > 0, false) THEN 'empty_payload' END AS reason
         FROM (SELECT DISTINCT * FROM job_categories)),
cs_v AS (SELECT *, CASE WHEN NOT coalesce(score BETWEEN 300 AND 850, false) THEN 'score_out_of_range' END AS reason
         FROM (SELECT DISTINCT * FROM credit_scores)),
lt_fv AS (SELECT loantypeid AS id, min(load_dttm) AS fv FROM lt_v WHERE reason IS NULL GROUP BY 1),
jc_fv AS (SELECT jobcategoryid AS id, min(load_dttm) AS fv FROM jc_v WHERE reason IS NULL GROUP BY 1),
cs_fv AS (SELECT creditscoreid AS id, min(load_dttm) AS fv FROM cs_v WHERE reason IS NULL GROUP BY 1),
b_v AS (SELECT b.*, CASE
          WHEN NOT coalesce(length(b.fullname) > 0 AND length(b.email) > 0, false) THEN 'empty_name_or_email'
          WHEN NOT coalesce(contains(b.email, '@'), false) THEN 'email_without_at'
          WHEN NOT coalesce(j.fv <= b.load_dttm, false) THEN 'unknown_job_category'
          WHEN NOT coalesce(c.fv <= b.load_dttm, false) THEN 'unknown_credit_score' END AS reason
        FROM (SELECT DISTINCT * FROM borrowers) b
        LEFT JOIN jc_fv j ON b.jobcategoryid = j.id LEFT JOIN cs_fv c ON b.creditscoreid = c.id),
b_fv AS (SELECT clientid AS id, min(load_dttm) AS fv FROM b_v WHERE reason IS NULL GROUP BY 1),
lp_v AS (SELECT p.*, CASE
          WHEN NOT coalesce(length(p.productname) > 0, false) THEN 'empty_name'
          WHEN NOT coalesce(t.fv <= p.load_dttm, false) THEN 'unknown_loan_type'
          WHEN NOT coalesce(p.interestrate BETWEEN 0 AND 100, false) THEN 'rate_out_of_range' END AS reason
        FROM (SELECT DISTINCT * FROM loan_products) p LEFT JOIN lt_fv t ON p.loantypeid = t.id),
lp_fv AS (SELECT loanproductid AS id, min(load_dttm) AS fv FROM lp_v WHERE reason IS NULL GROUP BY 1),
a_v AS (SELECT a.*, CASE
          WHEN NOT coalesce(c.fv <= a.load_dttm, false) THEN 'unknown_client'
          WHEN NOT coalesce(p.fv <= a.load_dttm, false) THEN 'unknown_product'
          WHEN NOT coalesce(a.requestedamount > 0, false) THEN 'amount_not_positive'
          WHEN NOT coalesce(a.paymentratio BETWEEN 0 AND 1, false) THEN 'ratio_out_of_range' END AS reason
        FROM (SELECT DISTINCT * FROM applications) a
        LEFT JOIN b_fv c ON a.clientid = c.id LEFT JOIN lp_fv p ON a.loanproductid = p.id),
a_fv AS (SELECT applicationid AS id, min(load_dttm) AS fv FROM a_v WHERE reason IS NULL GROUP BY 1),
l_v AS (SELECT l.*, CASE
          WHEN NOT coalesce(f.fv <= l.load_dttm, false) THEN 'unknown_application'
          WHEN NOT coalesce(l.amount > 0, false) THEN 'amount_not_positive'
          WHEN NOT coalesce(l.startdate < l.enddate, false) THEN 'start_not_before_end' END AS reason
        FROM (SELECT DISTINCT * FROM loans) l LEFT JOIN a_fv f ON l.applicationid = f.id),
dds_loan_types AS ({_first('lt_v', 'loantypeid', 'loantypeid, typename')}),
dds_credit_scores AS ({_first('cs_v', 'creditscoreid', 'creditscoreid, score')}),
dds_loan_products AS ({_first('lp_v', 'loanproductid', 'loanproductid, productname, loantypeid, interestrate')}),
dds_applications AS ({_first('a_v', 'applicationid', 'applicationid, clientid, applicationdate, requestedamount, '
                                                    'status, processingtime, loanproductid, paymentratio')}),
dds_loans AS ({_first('l_v', 'loanid', 'loanid, applicationid, amount, startdate, enddate, status')}),
b_p AS (SELECT DISTINCT clientid, {_B}, load_dttm FROM b_v WHERE reason IS NULL),
b_snap AS (SELECT r.clientid, {', '.join('r.' + a for a in BORROWER_ATTRS)}, r.load_dttm AS valid_from_dttm,
             coalesce((SELECT min(n.load_dttm) FROM b_p n WHERE n.clientid = r.clientid
                       AND n.load_dttm > r.load_dttm AND ({_differs(BORROWER_ATTRS, 'n', 'r')})), {OPEN})
               AS valid_to_dttm,
             NOT EXISTS (SELECT 1 FROM b_p q WHERE q.clientid = r.clientid AND q.load_dttm = (
                 SELECT max(z.load_dttm) FROM b_p z WHERE z.clientid = r.clientid AND z.load_dttm < r.load_dttm)
               AND NOT ({_differs(BORROWER_ATTRS, 'q', 'r')})) AS opens
           FROM b_p r),
scd2_borrowers_every_snapshot AS (SELECT clientid, {_B}, valid_from_dttm, valid_to_dttm FROM b_snap),
scd2_borrowers AS (SELECT clientid, {_B}, valid_from_dttm, valid_to_dttm FROM b_snap WHERE opens),
jc_p AS (SELECT DISTINCT jobcategoryid, categoryname, load_dttm FROM jc_v WHERE reason IS NULL),
jc_snap AS (SELECT r.jobcategoryid, r.categoryname, r.load_dttm AS valid_from_dttm,
              coalesce((SELECT min(n.load_dttm) FROM jc_p n WHERE n.jobcategoryid = r.jobcategoryid
                        AND n.load_dttm > r.load_dttm AND n.categoryname IS DISTINCT FROM r.categoryname),
                       {OPEN}) AS valid_to_dttm,
              NOT EXISTS (SELECT 1 FROM jc_p q WHERE q.jobcategoryid = r.jobcategoryid AND q.load_dttm = (
                  SELECT max(z.load_dttm) FROM jc_p z WHERE z.jobcategoryid = r.jobcategoryid
                  AND z.load_dttm < r.load_dttm) AND q.categoryname IS NOT DISTINCT FROM r.categoryname) AS opens
            FROM jc_p r),
scd2_job_categories_every_snapshot AS (SELECT jobcategoryid, categoryname, valid_from_dttm, valid_to_dttm
                                       FROM jc_snap),
scd2_job_categories AS (SELECT jobcategoryid, categoryname, valid_from_dttm, valid_to_dttm FROM jc_snap WHERE opens),
client_profile AS (
  SELECT b.clientid, b.fullname,
         CAST(date_part('year', age(DATE '2025-01-01', b.dateofbirth)) AS INTEGER) AS client_age,
         j.categoryname AS job_category, s.score AS credit_score,
         CAST(coalesce(n.cnt, 0) AS BIGINT) AS applications_count
  FROM scd2_borrowers b
  JOIN scd2_job_categories j ON b.jobcategoryid = j.jobcategoryid
       AND j.valid_from_dttm <= TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-01-01' < j.valid_to_dttm
  JOIN dds_credit_scores s ON b.creditscoreid = s.creditscoreid
  LEFT JOIN (SELECT clientid, count(*) AS cnt FROM dds_applications GROUP BY 1) n ON n.clientid = b.clientid
  WHERE b.valid_from_dttm <= TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-01-01' < b.valid_to_dttm),
client_month_activity AS (
  SELECT date_trunc('month', applicationdate) AS month, clientid, CAST(count(*) AS BIGINT) AS monthly_applications
  FROM dds_applications GROUP BY 1, 2)
"""


def _validate(view: str, key: str) -> str:
    return f"SELECT DISTINCT {key}, load_dttm, reason IS NULL AS passed, reason FROM {view}"


VALIDATE_LOAN_TYPES = _validate("lt_v", "loantypeid")
VALIDATE_JOB_CATEGORIES = _validate("jc_v", "jobcategoryid")
VALIDATE_CREDIT_SCORES = _validate("cs_v", "creditscoreid")
VALIDATE_BORROWERS = _validate("b_v", "clientid")
VALIDATE_LOAN_PRODUCTS = _validate("lp_v", "loanproductid")
VALIDATE_APPLICATIONS = _validate("a_v", "applicationid")
VALIDATE_LOANS = _validate("l_v", "loanid")

DDS_LOAN_TYPES = "SELECT * FROM dds_loan_types"
DDS_CREDIT_SCORES = "SELECT * FROM dds_credit_scores"
DDS_LOAN_PRODUCTS = "SELECT * FROM dds_loan_products"
DDS_APPLICATIONS = "SELECT * FROM dds_applications"
DDS_LOANS = "SELECT * FROM dds_loans"
SCD2_BORROWERS = "SELECT * FROM scd2_borrowers"
SCD2_BORROWERS_EVERY_SNAPSHOT = "SELECT * FROM scd2_borrowers_every_snapshot"
SCD2_JOB_CATEGORIES = "SELECT * FROM scd2_job_categories"
SCD2_JOB_CATEGORIES_EVERY_SNAPSHOT = "SELECT * FROM scd2_job_categories_every_snapshot"
CLIENT_PROFILE = "SELECT * FROM client_profile"
CLIENT_MONTH_ACTIVITY = "SELECT * FROM client_month_activity"

STAGE_REJECTS_QUARANTINE = " UNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS table_name, CAST({k} AS BIGINT) AS row_key, load_dttm, reason FROM {v} "
    f"WHERE reason IS NOT NULL"
    for t, v, k in [("loan_types", "lt_v", "loantypeid"), ("credit_scores", "cs_v", "creditscoreid"),
                    ("job_categories", "jc_v", "jobcategoryid"), ("borrowers", "b_v", "clientid"),
                    ("loan_products", "lp_v", "loanproductid"), ("applications", "a_v", "applicationid"),
                    ("loans", "l_v", "loanid")])

REJECT_NOTES = f"""
SELECT table_name, load_dttm, row_key, reason, CAST(note_rank AS INTEGER) AS note_rank,
       CAST(row_key AS VARCHAR) || ' ' || reason AS note
FROM (SELECT *, row_number() OVER (PARTITION BY table_name, load_dttm ORDER BY row_key) AS note_rank
      FROM ({STAGE_REJECTS_QUARANTINE}))
WHERE note_rank <= 10
"""

APPLICATIONS_MONTHLY = f"""
WITH a AS (SELECT d.*, p.productname, date_trunc('month', d.applicationdate) AS month
           FROM dds_applications d LEFT JOIN dds_loan_products p ON d.loanproductid = p.loanproductid),
m AS (SELECT month, CAST(count(applicationid) AS BIGINT) AS total_applications,
             CAST(count(DISTINCT clientid) AS BIGINT) AS unique_clients,
             CAST(count_if(status = 'Одобрена') AS BIGINT) AS approved,
             CAST(count_if(status = 'Отклонена') AS BIGINT) AS rejected,
             CAST(count_if(status = 'Аннулирована') AS BIGINT) AS canceled,
             CAST(count_if(status = 'Анализ') AS BIGINT) AS analysis,
             {_cents('requestedamount')} AS s1, count(requestedamount) AS n1,
             {_cents('processingtime')} AS s2, count(processingtime) AS n2,
             {_cents('paymentratio')} AS s3, count(paymentratio) AS n3
      FROM a GROUP BY month),
mp AS (SELECT month, productname,
              row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, productname) AS rn
       FROM a WHERE productname IS NOT NULL GROUP BY month, productname)
SELECT m.month, total_applications, unique_clients, approved, rejected, canceled, analysis,
       {_r('CAST(approved AS HUGEINT) * 10000', 'total_applications')} AS approval_rate,
       {_r('s1', 'n1')} AS avg_requested_amount, {_r('s2', 'n2')} AS avg_processing_seconds,
       {_r('s3', 'n3')} AS avg_payment_ratio, mp.productname AS most_popular_product
FROM m LEFT JOIN mp ON m.month = mp.month AND mp.rn = 1
"""

LOANS_MONTHLY = f"""
WITH x AS (SELECT l.loanid, l.amount, l.status, a.clientid, p.productname, p.interestrate, t.typename,
                  date_trunc('month', a.applicationdate) AS month
           FROM dds_loans l JOIN dds_applications a ON l.applicationid = a.applicationid
           LEFT JOIN dds_loan_products p ON a.loanproductid = p.loanproductid
           LEFT JOIN dds_loan_types t ON p.loantypeid = t.loantypeid),
m AS (SELECT month, CAST(count(loanid) AS BIGINT) AS loans_issued,
             CAST(count(DISTINCT clientid) AS BIGINT) AS unique_clients_with_loans,
             CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount_issued,
             {_cents('amount')} AS s1, count(amount) AS n1,
             CAST(count_if(status = 'Активен') AS BIGINT) AS active_loans,
             CAST(count_if(status = 'Просрочен') AS BIGINT) AS overdue_loans,
             CAST(count_if(status = 'Закрыт') AS BIGINT) AS closed_loans,
             {_cents('interestrate')} AS s2, count(interestrate) AS n2
      FROM x GROUP BY month),
mp AS (SELECT month, productname, row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, productname) AS rn
       FROM x WHERE productname IS NOT NULL GROUP BY month, productname),
mt AS (SELECT month, typename, row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, typename) AS rn
       FROM x WHERE typename IS NOT NULL GROUP BY month, typename)
SELECT m.month, loans_issued, unique_clients_with_loans, total_amount_issued,
       {_r('s1', 'n1')} AS avg_loan_amount, mp.productname AS most_popular_product,
       mt.typename AS most_popular_type, active_loans, overdue_loans, closed_loans,
       {_r('CAST(overdue_loans AS HUGEINT) * 10000', 'loans_issued')} AS overdue_rate,
       {_r('s2', 'n2')} AS avg_interest_rate
FROM m LEFT JOIN mp ON m.month = mp.month AND mp.rn = 1 LEFT JOIN mt ON m.month = mt.month AND mt.rn = 1
"""

CLIENTS_MONTHLY = f"""
WITH x AS (SELECT c.month, c.clientid, c.monthly_applications, p.client_age, p.job_category, p.credit_score,
                  p.applications_count
           FROM client_month_activity c JOIN client_profile p ON c.clientid = p.clientid
           WHERE c.month IS NOT NULL),
m AS (SELECT month, CAST(count(DISTINCT clientid) AS BIGINT) AS new_clients,
             {_cents('client_age')} AS s1, count(client_age) AS n1,
             {_cents('credit_score')} AS s2, count(credit_score) AS n2,
             CAST(sum(monthly_applications) AS BIGINT) AS total_applications,
             {_cents('applications_count')} AS s3, count(applications_count) AS n3
      FROM x GROUP BY month),
mj AS (SELECT month, job_category, row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, job_category) AS rn
       FROM x WHERE job_category IS NOT NULL GROUP BY month, job_category)
SELECT m.month, new_clients, {_r('s1', 'n1')} AS avg_client_age, mj.job_category AS most_common_job,
       {_r('s2', 'n2')} AS avg_credit_score, total_applications,
       {_r('s3', 'n3')} AS avg_applications_per_client
FROM m LEFT JOIN mj ON m.month = mj.month AND mj.rn = 1
"""

BORROWERS_AS_OF = f"""
SELECT clientid, {_B}, valid_from_dttm FROM scd2_borrowers
WHERE valid_from_dttm <= TIMESTAMP '2024-07-01' AND TIMESTAMP '2024-07-01' < valid_to_dttm
"""

OPEN_VERSION_INFLATION = f"""
SELECT clientid, CAST(count_if(valid_to_dttm = {OPEN}) AS BIGINT) AS open_versions,
       CAST(count(*) AS BIGINT) AS versions
FROM scd2_borrowers_every_snapshot GROUP BY clientid HAVING count_if(valid_to_dttm = {OPEN}) > 1
"""

BORROWER_AGE_BANDS = f"""
SELECT CAST(10 * floor(client_age / 10) AS INTEGER) AS age_band, CAST(count(*) AS BIGINT) AS clients,
       {_r(_cents('credit_score'), 'count(credit_score)')} AS avg_credit_score,
       {_r(_cents('applications_count'), 'count(applications_count)')} AS avg_applications
FROM client_profile GROUP BY 1
"""

APPLICATIONS_MONTHLY_BY_LOAN_TYPE = f"""
SELECT date_trunc('month', a.applicationdate) AS month, t.typename,
       CAST(count(*) AS BIGINT) AS total_applications,
       CAST(count_if(a.status = 'Одобрена') AS BIGINT) AS approved,
       {_r("CAST(count_if(a.status = 'Одобрена') AS HUGEINT) * 10000", 'count(*)')} AS approval_rate,
       CAST(sum(a.requestedamount) AS DECIMAL(25,2)) AS total_requested_amount
FROM dds_applications a LEFT JOIN dds_loan_products p ON a.loanproductid = p.loanproductid
LEFT JOIN dds_loan_types t ON p.loantypeid = t.loantypeid
GROUP BY 1, 2
"""

APPLICATIONS_WITH_BORROWER_AS_OF = """
SELECT a.applicationid, a.clientid, a.applicationdate, b.valid_from_dttm AS version_valid_from,
       b.jobcategoryid, b.creditscoreid
FROM dds_applications a LEFT JOIN scd2_borrowers b ON a.clientid = b.clientid
  AND b.valid_from_dttm <= a.applicationdate AND a.applicationdate < b.valid_to_dttm
"""

APPROVAL_BY_SCORE_BAND = f"""
SELECT CAST(50 * floor(s.score / 50) AS INTEGER) AS score_band, CAST(count(*) AS BIGINT) AS applications,
       CAST(count_if(a.status = 'Одобрена') AS BIGINT) AS approved,
       {_r("CAST(count_if(a.status = 'Одобрена') AS HUGEINT) * 10000", 'count(*)')} AS approval_rate
FROM ({APPLICATIONS_WITH_BORROWER_AS_OF}) w JOIN dds_applications a ON w.applicationid = a.applicationid
LEFT JOIN dds_credit_scores s ON w.creditscoreid = s.creditscoreid
GROUP BY 1
"""

LOANS_LATEST_STATUS = """
SELECT loanid, applicationid, amount, startdate, enddate, status, first_load_dttm, load_dttm AS last_load_dttm
FROM (SELECT *, row_number() OVER (PARTITION BY loanid ORDER BY load_dttm DESC) AS rn,
             min(load_dttm) OVER (PARTITION BY loanid) AS first_load_dttm
      FROM l_v WHERE reason IS NULL) WHERE rn = 1
"""

APPLICATIONS_LATEST_STATUS = """
SELECT applicationid, clientid, applicationdate, requestedamount, status, processingtime, loanproductid,
       paymentratio, first_load_dttm, load_dttm AS last_load_dttm
FROM (SELECT *, row_number() OVER (PARTITION BY applicationid ORDER BY load_dttm DESC) AS rn,
             min(load_dttm) OVER (PARTITION BY applicationid) AS first_load_dttm
      FROM a_v WHERE reason IS NULL) WHERE rn = 1
"""

LOAN_PERFORMANCE_BY_SCORE_BAND = f"""
SELECT CAST(50 * floor(s.score / 50) AS INTEGER) AS score_band, CAST(count(*) AS BIGINT) AS loans,
       CAST(count_if(l.status = 'Просрочен') AS BIGINT) AS overdue,
       {_r("CAST(count_if(l.status = 'Просрочен') AS HUGEINT) * 10000", 'count(*)')} AS overdue_rate,
       {_r(_cents('l.amount'), 'count(l.amount)')} AS avg_amount
FROM ({LOANS_LATEST_STATUS}) l JOIN ({APPLICATIONS_WITH_BORROWER_AS_OF}) w ON l.applicationid = w.applicationid
LEFT JOIN dds_credit_scores s ON w.creditscoreid = s.creditscoreid
GROUP BY 1
"""

TOP_PRODUCTS_MONTHLY = """
SELECT month, CAST(rnk AS INTEGER) AS rank, productname, applications FROM (
  SELECT month, productname, applications,
         row_number() OVER (PARTITION BY month ORDER BY applications DESC, productname) AS rnk
  FROM (SELECT date_trunc('month', a.applicationdate) AS month, p.productname, CAST(count(*) AS BIGINT) AS applications
        FROM dds_applications a JOIN dds_loan_products p ON a.loanproductid = p.loanproductid
        WHERE p.productname IS NOT NULL GROUP BY 1, 2))
WHERE rnk <= 3
"""

TOP_CLIENTS_BY_APPLICATIONS = f"""
SELECT CAST(rnk AS INTEGER) AS rank, clientid, applications,
       {_r('CAST(applications AS HUGEINT) * 10000', 'total')} AS share
FROM (SELECT clientid, applications, sum(applications) OVER () AS total,
             row_number() OVER (ORDER BY applications DESC, clientid) AS rnk
      FROM (SELECT clientid, CAST(count(*) AS BIGINT) AS applications FROM dds_applications GROUP BY 1))
WHERE rnk <= 10
"""

FIRST_APPLICATION_COHORTS = """
WITH cm AS (SELECT DISTINCT clientid, date_trunc('month', applicationdate) AS month FROM dds_applications),
c AS (SELECT clientid, min(month) AS cohort FROM cm GROUP BY 1)
SELECT cm.month, CAST(count(*) AS BIGINT) AS active_clients,
       CAST(count_if(cm.month = c.cohort) AS BIGINT) AS first_time_clients,
       CAST(count_if(cm.month <> c.cohort) AS BIGINT) AS returning_clients
FROM cm JOIN c ON cm.clientid = c.clientid GROUP BY 1
"""

COHORT_RETENTION = """
WITH cm AS (SELECT DISTINCT clientid, date_trunc('month', applicationdate) AS month FROM dds_applications),
c AS (SELECT clientid, min(month) AS cohort FROM cm GROUP BY 1),
sz AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort AS cohort_month,
       CAST(date_diff('month', c.cohort, cm.month) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS active_clients, CAST(any_value(sz.cohort_size) AS BIGINT) AS cohort_size
FROM cm JOIN c ON cm.clientid = c.clientid JOIN sz ON sz.cohort = c.cohort
GROUP BY 1, 2
"""

DECISION_LATENCY_MONTHLY = f"""
WITH r AS (SELECT DISTINCT applicationid, applicationdate, status, load_dttm FROM applications),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY applicationid ORDER BY load_dttm) AS rn FROM r)
      WHERE rn = 1 AND status = 'Анализ'),
d AS (SELECT f.applicationid, f.applicationdate, f.load_dttm AS t0, min(r.load_dttm) AS t1
      FROM f JOIN r ON r.applicationid = f.applicationid AND r.load_dttm > f.load_dttm AND r.status <> 'Анализ'
      GROUP BY 1, 2, 3),
w AS (SELECT date_trunc('month', applicationdate) AS month, epoch_us(t1) - epoch_us(t0) AS us FROM d)
SELECT month, CAST(count(*) AS BIGINT) AS decided,
       {_r('CAST(sum(us) AS HUGEINT) * 100', 'count(*) * 86400000000')} AS avg_wait_days,
       CAST(max(floor(us / 86400000000)) AS BIGINT) AS max_wait_days
FROM w GROUP BY 1
"""

APPLICATION_ARRIVAL_LAG = """
WITH r AS (SELECT DISTINCT * FROM applications),
nk AS (SELECT load_dttm, count(*) AS new_keys FROM (SELECT applicationid, min(load_dttm) AS load_dttm FROM r GROUP BY 1)
       GROUP BY 1)
SELECT r.load_dttm, CAST(count(*) AS BIGINT) AS row_count, CAST(coalesce(any_value(nk.new_keys), 0) AS BIGINT) AS new_keys,
       CAST(count_if(r.applicationdate < r.load_dttm - INTERVAL 7 DAY) AS BIGINT) AS late_rows,
       CAST(max(floor((epoch_us(r.load_dttm) - epoch_us(r.applicationdate)) / 86400000000)) AS BIGINT) AS max_lag_days
FROM r LEFT JOIN nk ON r.load_dttm = nk.load_dttm GROUP BY r.load_dttm
"""


def _transitions(table: str, key: str, count_name: str) -> str:
    return f"""
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT {key}) AS BIGINT) AS {count_name}
FROM (SELECT {key}, lag(status) OVER (PARTITION BY {key} ORDER BY load_dttm) AS from_status, status AS to_status,
             lag(load_dttm) OVER (PARTITION BY {key} ORDER BY load_dttm) AS prev
      FROM (SELECT DISTINCT {key}, status, load_dttm FROM {table}))
WHERE prev IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY 1, 2
"""


APPLICATION_STATUS_TRANSITIONS = _transitions("applications", "applicationid", "applications")
LOAN_STATUS_TRANSITIONS = _transitions("loans", "loanid", "loans")

REPEAT_APPLICATIONS_30D = """
SELECT clientid, CAST(count(*) AS BIGINT) AS applications,
       CAST(coalesce(sum(CASE WHEN gap <= 2592000000000 THEN 1 ELSE 0 END), 0) AS BIGINT) AS repeats,
       CAST(floor(min(gap) / 1000000) AS BIGINT) AS min_gap_seconds
FROM (SELECT clientid, epoch_us(applicationdate)
             - epoch_us(lag(applicationdate) OVER (PARTITION BY clientid ORDER BY applicationdate, applicationid)) AS gap
      FROM dds_applications)
GROUP BY 1
"""

LOANS_ON_UNAPPROVED_APPLICATIONS = """
SELECT l.loanid, l.applicationid, a.status AS application_status, l.amount
FROM dds_loans l JOIN dds_applications a ON l.applicationid = a.applicationid
WHERE a.status IS DISTINCT FROM 'Одобрена'
"""

MULTIPLE_LOANS_PER_APPLICATION = """
SELECT applicationid, CAST(count(*) AS BIGINT) AS loans, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount,
       min(loanid) AS first_loanid
FROM dds_loans GROUP BY 1 HAVING count(*) >= 2
"""

OUTSTANDING_PORTFOLIO_DAILY = """
SELECT CAST(d.day AS DATE) AS day, CAST(count(l.loanid) AS BIGINT) AS loans,
       CAST(coalesce(sum(l.amount), 0) AS DECIMAL(25,2)) AS outstanding_amount
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) AS d(day)
LEFT JOIN dds_loans l ON l.startdate <= d.day + INTERVAL 1 DAY AND d.day + INTERVAL 1 DAY < l.enddate
GROUP BY 1
"""

LOAN_VINTAGE_STATUS = f"""
SELECT date_trunc('month', startdate) AS start_month, CAST(count(*) AS BIGINT) AS loans,
       CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount,
       CAST(count_if(status = 'Активен') AS BIGINT) AS active,
       CAST(count_if(status = 'Просрочен') AS BIGINT) AS overdue,
       CAST(count_if(status = 'Закрыт') AS BIGINT) AS closed,
       {_r("CAST(count_if(status = 'Просрочен') AS HUGEINT) * 10000", 'count(*)')} AS overdue_rate
FROM ({LOANS_LATEST_STATUS}) GROUP BY 1
"""

LOAN_PRODUCTS_LATEST = """
WITH p AS (SELECT DISTINCT loanproductid, productname, loantypeid, interestrate, load_dttm FROM lp_v
           WHERE reason IS NULL),
c AS (SELECT loanproductid, count_if(prev IS NOT NULL AND prev <> interestrate) AS rate_changes
      FROM (SELECT *, lag(interestrate) OVER (PARTITION BY loanproductid ORDER BY load_dttm) AS prev FROM p) GROUP BY 1)
SELECT p.loanproductid, p.productname, p.loantypeid, p.interestrate, CAST(c.rate_changes AS BIGINT) AS rate_changes
FROM (SELECT *, row_number() OVER (PARTITION BY loanproductid ORDER BY load_dttm DESC) AS rn FROM p) p
JOIN c ON p.loanproductid = c.loanproductid WHERE rn = 1
"""

BORROWERS_SOURCE_SNAPSHOT = """
SELECT clientid, fullname, dateofbirth, email, phone, registrationdate, jobcategoryid, creditscoreid, load_dttm
FROM (SELECT *, row_number() OVER (PARTITION BY clientid ORDER BY load_dttm DESC) AS rn FROM borrowers) WHERE rn = 1
"""

CHECK_UNIQUE_EMAILS = """
SELECT email, CAST(count(*) AS BIGINT) AS clients, min(clientid) AS min_clientid, max(clientid) AS max_clientid
FROM (SELECT *, row_number() OVER (PARTITION BY clientid ORDER BY load_dttm DESC) AS rn FROM borrowers)
WHERE rn = 1 AND email IS NOT NULL GROUP BY email HAVING count(*) >= 2
"""

FIRST_SEEN_EMAILS = """
SELECT email, clientid, load_dttm FROM (
  SELECT email, clientid, load_dttm, row_number() OVER (PARTITION BY email ORDER BY load_dttm, clientid) AS rn
  FROM borrowers WHERE email IS NOT NULL)
WHERE rn = 1
"""

STALE_LOAN_STATUSES = f"""
SELECT d.status AS loaded_status, l.status AS latest_status, CAST(count(*) AS BIGINT) AS loans,
       CAST(sum(l.amount) AS DECIMAL(25,2)) AS latest_amount
FROM dds_loans d JOIN ({LOANS_LATEST_STATUS}) l ON d.loanid = l.loanid
WHERE d.status IS DISTINCT FROM l.status
GROUP BY 1, 2
"""

SOURCE_LOAD_STATUS = " UNION ALL ".join(
    f"SELECT '{t}' AS tablename, load_dttm AS loaddate, 'DONE' AS status, CAST(count(*) AS BIGINT) AS recordcount "
    f"FROM (SELECT DISTINCT * FROM {t}) GROUP BY load_dttm"
    for t in ["loan_types", "credit_scores", "job_categories", "borrowers", "loan_products", "applications",
              "loans"])

SOURCE_READY_GATE = """
SELECT CAST(d.day AS DATE) AS day, count(s.tablename) = 0 AS ready,
       coalesce(list_sort(list(DISTINCT s.tablename) FILTER (WHERE s.tablename IS NOT NULL)), []::VARCHAR[])
         AS blocking_tables
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) AS d(day)
LEFT JOIN data_load_status s ON CAST(s.loaddate AS DATE) = CAST(d.day AS DATE) AND s.status IS DISTINCT FROM 'DONE'
GROUP BY 1
"""

CHECK_UNIQUE_KEYS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS row_key, load_dttm, CAST(count(*) AS BIGINT) AS distinct_rows "
    f"FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k}, load_dttm HAVING count(*) > 1"
    for t, k in [("loan_types", "loantypeid"), ("credit_scores", "creditscoreid"),
                 ("job_categories", "jobcategoryid"), ("borrowers", "clientid"),
                 ("loan_products", "loanproductid"), ("applications", "applicationid"), ("loans", "loanid")])

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{fk}' AS fk_column, '{p}' AS parent_table, "
    f"CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT {fk}) AS BIGINT) AS orphan_keys "
    f"FROM (SELECT DISTINCT * FROM {c}) x WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {p} "
    f"WHERE {pk} IS NOT NULL)"
    for c, fk, p, pk in [("borrowers", "jobcategoryid", "job_categories", "jobcategoryid"),
                         ("borrowers", "creditscoreid", "credit_scores", "creditscoreid"),
                         ("loan_products", "loantypeid", "loan_types", "loantypeid"),
                         ("applications", "clientid", "borrowers", "clientid"),
                         ("applications", "loanproductid", "loan_products", "loanproductid"),
                         ("loans", "applicationid", "applications", "applicationid")])


def _latest_changes(table: str, view: str, key: str, cols: str) -> str:
    return f"""
SELECT '{table}' AS table_name, b.load_dttm, CAST(coalesce(i, 0) AS BIGINT) AS rows_inserted, CAST(coalesce(u, 0) AS BIGINT) AS rows_updated,
       CAST(coalesce(n, 0) - coalesce(i, 0) - coalesce(u, 0) AS BIGINT) AS rows_unchanged,
       CAST(sum(coalesce(i, 0)) OVER (ORDER BY b.load_dttm) AS BIGINT) AS rows_after
FROM (SELECT DISTINCT load_dttm FROM {table}) b
LEFT JOIN (SELECT load_dttm, count(*) AS n, count_if(before IS NULL) AS i, count_if(before IS NOT NULL AND now IS DISTINCT FROM was) AS u
           FROM (SELECT load_dttm, row({cols}) AS now, lag(row({cols})) OVER w AS was, lag(load_dttm) OVER w AS before
                 FROM (SELECT DISTINCT * FROM {view} WHERE reason IS NULL) WINDOW w AS (PARTITION BY {key} ORDER BY load_dttm))
           GROUP BY 1) c ON b.load_dttm = c.load_dttm"""


LATEST_STATE_LOAD = " UNION ALL ".join(f"SELECT * FROM ({_latest_changes(*t)})" for t in [
    ("loans", "l_v", "loanid", "applicationid, amount, startdate, enddate, status"),
    ("applications", "a_v", "applicationid", "clientid, applicationdate, requestedamount, status, processingtime, loanproductid, paymentratio"),
    ("loan_products", "lp_v", "loanproductid", "productname, loantypeid, interestrate")])


def _replayed(name: str, view: str, key: str, own_rules: str, *parents: tuple[str, str]) -> str:
    joins = " ".join(f"JOIN {known} k{i} ON r.{fk} = k{i}.id" for i, (fk, known) in enumerate(parents))
    at = "greatest(r.load_dttm, " + ", ".join(f"k{i}.since" for i in range(len(parents))) + ")"
    return f"""
{name}_r AS (SELECT DISTINCT r.{key} AS id, r.load_dttm, r.reason, {at} AS since FROM {view} r {joins} WHERE r.reason IS NOT NULL AND {own_rules}),
{name}_k AS (SELECT id, min(since) AS since FROM (SELECT {key} AS id, load_dttm AS since FROM {view} WHERE reason IS NULL
                                            UNION ALL SELECT id, since FROM {name}_r) GROUP BY 1)"""


QUARANTINE_REPLAY = f"""
WITH lt_k AS (SELECT id, fv AS since FROM lt_fv), jc_k AS (SELECT id, fv AS since FROM jc_fv), cs_k AS (SELECT id, fv AS since FROM cs_fv),
{_replayed("b", "b_v", "clientid", "length(fullname) > 0 AND length(email) > 0 AND contains(email, '@')", ("jobcategoryid", "jc_k"), ("creditscoreid", "cs_k"))},
{_replayed("lp", "lp_v", "loanproductid", "length(productname) > 0 AND interestrate BETWEEN 0 AND 100", ("loantypeid", "lt_k"))},
{_replayed("a", "a_v", "applicationid", "requestedamount > 0 AND paymentratio BETWEEN 0 AND 1", ("clientid", "b_k"), ("loanproductid", "lp_k"))},
{_replayed("l", "l_v", "loanid", "amount > 0 AND startdate < enddate", ("applicationid", "a_k"))}
""" + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, r.id AS row_key, r.load_dttm, r.reason, r.since AS replay_dttm, r.since = k.since AS fills_gap "
    f"FROM {n}_r r JOIN {n}_k k ON r.id = k.id"
    for table, n in [("borrowers", "b"), ("loan_products", "lp"), ("applications", "a"), ("loans", "l")])

REPAIR_SNAPSHOT_HISTORIES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, v.{key} AS row_key, v.valid_from_dttm, s.valid_from_dttm AS repaired_from_dttm, "
    f"s.valid_to_dttm AS repaired_to_dttm FROM scd2_{table}_every_snapshot v JOIN scd2_{table} s ON v.{key} = s.{key} "
    f"AND s.valid_from_dttm <= v.valid_from_dttm AND v.valid_from_dttm < s.valid_to_dttm"
    for table, key in [("borrowers", "clientid"), ("job_categories", "jobcategoryid")])

APPLICATION_CREDIT_HISTORY = f"""
WITH e AS (SELECT a.applicationid, count(o.applicationid) AS n, count_if(o.status = 'Одобрена') AS approved, max(o.applicationdate) AS latest
           FROM dds_applications a LEFT JOIN dds_applications o ON o.clientid = a.clientid AND o.applicationdate < a.applicationdate GROUP BY 1),
client_loans AS (SELECT l.*, a.clientid FROM dds_loans l JOIN dds_applications a ON l.applicationid = a.applicationid),
r AS (SELECT a.applicationid, count(l.loanid) AS n, coalesce(sum(l.amount), 0) AS amount
      FROM dds_applications a LEFT JOIN client_loans l ON l.clientid = a.clientid AND l.startdate <= a.applicationdate AND a.applicationdate < l.enddate
      GROUP BY 1)
SELECT a.applicationid, a.clientid, a.applicationdate, CAST(e.n AS BIGINT) AS earlier_applications, CAST(coalesce(e.approved, 0) AS BIGINT) AS earlier_approved,
       CAST(date_diff('microsecond', e.latest, a.applicationdate) // 86400000000 AS BIGINT) AS days_since_previous,
       CAST(r.n AS BIGINT) AS running_loans, CAST(r.amount AS DECIMAL(25,2)) AS running_amount
FROM dds_applications a JOIN e ON a.applicationid = e.applicationid JOIN r ON a.applicationid = r.applicationid
"""

LOAN_ROLL_RATES_MONTHLY = f"""
WITH months AS (SELECT unnest(generate_series(TIMESTAMP '2023-12-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS month),
s AS (SELECT m.month, l.loanid, arg_max(l.status, l.load_dttm) AS status, arg_max(l.amount, l.load_dttm) AS amount
      FROM months m JOIN (SELECT * FROM l_v WHERE reason IS NULL) l ON l.load_dttm < m.month + INTERVAL 1 MONTH GROUP BY 1, 2),
g AS (SELECT n.month, p.status AS from_status, n.status AS to_status, count(*) AS loans, sum(n.amount) AS amount
      FROM s n LEFT JOIN s p ON n.loanid = p.loanid AND p.month = n.month - INTERVAL 1 MONTH
      WHERE n.month >= TIMESTAMP '2024-01-01' GROUP BY 1, 2, 3)
SELECT month, from_status, to_status, CAST(loans AS BIGINT) AS loans, CAST(amount AS DECIMAL(25,2)) AS amount,
       {_r("loans * 10000", "sum(loans) OVER (PARTITION BY month, from_status)")} AS loans_share
FROM g
"""


REFERENCE_SQL: dict[str, str] = {
    "validate_loan_types": VALIDATE_LOAN_TYPES,
    "validate_job_categories": VALIDATE_JOB_CATEGORIES,
    "validate_credit_scores": VALIDATE_CREDIT_SCORES,
    "validate_borrowers": VALIDATE_BORROWERS,
    "validate_loan_products": VALIDATE_LOAN_PRODUCTS,
    "validate_applications": VALIDATE_APPLICATIONS,
    "validate_loans": VALIDATE_LOANS,
    "stage_rejects_quarantine": STAGE_REJECTS_QUARANTINE,
    "reject_notes": REJECT_NOTES,
    "check_unique_keys": CHECK_UNIQUE_KEYS,
    "check_foreign_keys": CHECK_FOREIGN_KEYS,
    "check_unique_emails": CHECK_UNIQUE_EMAILS,
    "first_seen_emails": FIRST_SEEN_EMAILS,
    "dds_loan_types": DDS_LOAN_TYPES,
    "dds_credit_scores": DDS_CREDIT_SCORES,
    "dds_loan_products": DDS_LOAN_PRODUCTS,
    "dds_applications": DDS_APPLICATIONS,
    "dds_loans": DDS_LOANS,
    "scd2_job_categories": SCD2_JOB_CATEGORIES,
    "scd2_borrowers": SCD2_BORROWERS,
    "scd2_job_categories_every_snapshot": SCD2_JOB_CATEGORIES_EVERY_SNAPSHOT,
    "scd2_borrowers_every_snapshot": SCD2_BORROWERS_EVERY_SNAPSHOT,
    "borrowers_as_of": BORROWERS_AS_OF,
    "open_version_inflation": OPEN_VERSION_INFLATION,
    "borrowers_source_snapshot": BORROWERS_SOURCE_SNAPSHOT,
    "loans_latest_status": LOANS_LATEST_STATUS,
    "applications_latest_status": APPLICATIONS_LATEST_STATUS,
    "loan_products_latest": LOAN_PRODUCTS_LATEST,
    "applications_monthly": APPLICATIONS_MONTHLY,
    "loans_monthly": LOANS_MONTHLY,
    "client_profile": CLIENT_PROFILE,
    "client_month_activity": CLIENT_MONTH_ACTIVITY,
    "clients_monthly": CLIENTS_MONTHLY,
    "borrower_age_bands": BORROWER_AGE_BANDS,
    "applications_monthly_by_loan_type": APPLICATIONS_MONTHLY_BY_LOAN_TYPE,
    "applications_with_borrower_as_of": APPLICATIONS_WITH_BORROWER_AS_OF,
    "approval_by_score_band": APPROVAL_BY_SCORE_BAND,
    "loan_performance_by_score_band": LOAN_PERFORMANCE_BY_SCORE_BAND,
    "top_products_monthly": TOP_PRODUCTS_MONTHLY,
    "top_clients_by_applications": TOP_CLIENTS_BY_APPLICATIONS,
    "first_application_cohorts": FIRST_APPLICATION_COHORTS,
    "cohort_retention": COHORT_RETENTION,
    "decision_latency_monthly": DECISION_LATENCY_MONTHLY,
    "application_arrival_lag": APPLICATION_ARRIVAL_LAG,
    "application_status_transitions": APPLICATION_STATUS_TRANSITIONS,
    "loan_status_transitions": LOAN_STATUS_TRANSITIONS,
    "repeat_applications_30d": REPEAT_APPLICATIONS_30D,
    "loans_on_unapproved_applications": LOANS_ON_UNAPPROVED_APPLICATIONS,
    "multiple_loans_per_application": MULTIPLE_LOANS_PER_APPLICATION,
    "outstanding_portfolio_daily": OUTSTANDING_PORTFOLIO_DAILY,
    "loan_vintage_status": LOAN_VINTAGE_STATUS,
    "stale_loan_statuses": STALE_LOAN_STATUSES,
    "source_load_status": SOURCE_LOAD_STATUS,
    "source_ready_gate": SOURCE_READY_GATE,
    "latest_state_load": LATEST_STATE_LOAD,
    "quarantine_replay": QUARANTINE_REPLAY,
    "repair_snapshot_histories": REPAIR_SNAPSHOT_HISTORIES,
    "application_credit_history": APPLICATION_CREDIT_HISTORY,
    "loan_roll_rates_monthly": LOAN_ROLL_RATES_MONTHLY,
}


def reference_sql_by_name() -> dict[str, str]:
    """Complete DuckDB statements keyed by query name."""
    return {name: f"WITH {WAREHOUSE_VIEWS}\nSELECT * FROM ({body}) AS q" for name, body in REFERENCE_SQL.items()}
