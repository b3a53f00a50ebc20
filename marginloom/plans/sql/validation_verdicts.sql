-- uses: data_contract_checks, pattern_findings
SELECT check_name, violations AS observed, passed
FROM data_contract_checks
WHERE check_name NOT IN ('unique_skus', 'unique_asins', 'net_reconciliation')
UNION ALL
SELECT check_name, findings, findings > 0
FROM pattern_findings
