SELECT
    (SELECT count(*) FROM patients) AS patients,
    (SELECT count(*) FROM encounters) AS encounters,
    (SELECT count(*) FROM claims_transactions) AS claim_transactions
