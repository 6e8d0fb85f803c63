-- needs: compared_values = site_package_costs, rank_tests
SELECT test.site, test.carrier, * EXCLUDE (test) FROM rank_tests
