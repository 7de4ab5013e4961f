-- Uses: normalised_tests
SELECT * FROM normalised_tests WHERE rt_source = 'App'
