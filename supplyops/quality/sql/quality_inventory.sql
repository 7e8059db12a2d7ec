-- uses: standard_rule_results
FROM standard_rule_results WHERE entity = 'inventory'
