SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY auc_no_leak DESC, cell_no, attempt_id)::INT AS place,
       attempt_id, cell_no, dim_method, clf_method, spca_k, n_components, auc_no_leak, acc_no_leak
FROM (SELECT DISTINCT * FROM grid_log WHERE returncode = 0 AND isfinite(auc_no_leak))
QUALIFY place <= 10
