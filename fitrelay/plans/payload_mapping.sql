-- Receiver fields of each fitness report row of company 189.
WITH report AS (FROM {fitness_report})
SELECT
    patient_id,
    first_name AS "firstName",
    last_name AS "lastName",
    fiscal_code AS "taxIdCode",
    mansione AS "jobTitle",
    tipologia AS "type",
    base_periodicity AS "visitFrequency",
    risk_factors AS "riskFactorsEvaluated",
    integrative_tests AS "additionalExaminations",
    result AS "fitnessJudgement",
    CASE WHEN prescriptions IS NULL
              OR regexp_full_match(prescriptions, '[ \t\n\x0B\f\r\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*')
         THEN '-' ELSE prescriptions END AS "prescriptionsLimitations",
    strftime(last_visit_date - INTERVAL 2 HOUR, '%Y-%m-%dT%H:%M:%S.%gZ') AS "lastVisitDateTime",
    strftime(expiration_date, '%Y-%m-%d') AS "fitnessExpirationDate",
    CAST(NULL AS VARCHAR) AS "immunologicalCoverageStatus",
    CAST(NULL AS VARCHAR) AS "immunologicalCoverageExpiration",
    medico_competente AS "competentDoctor",
    strftime(transmission_to_worker, '%Y-%m-%d') AS "sentToWorkerDate",
    strftime(transmission_to_employer, '%Y-%m-%d') AS "sentToEmployerDate",
    CASE WHEN regexp_full_match(judgement_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
         THEN strftime(CAST(try_strptime(left(judgement_date, 19), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS DATE), '%Y-%m-%d')
    END AS "judgementDate"
FROM report
