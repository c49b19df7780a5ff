SELECT example_id, run_id,
       CASE WHEN valid THEN (p_lr + p_svm + p_boost) / 3 END AS p_equal,
       CASE WHEN valid THEN (p_lr + p_svm + 2 * p_boost) / 4 END AS p_weighted
FROM (SELECT *, len([p FOR p IN [p_lr, p_svm, p_boost] IF abs(p - 0.5) <= 0.5]) = 3 AS valid FROM voter_scores)
