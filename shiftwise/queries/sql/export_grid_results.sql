SELECT DISTINCT attempt_id, search_id, cell_no,
       coalesce(dim_method, '') AS dim_method, coalesce(clf_method, '') AS clf_method, coalesce(voters, '') AS voters,
       spca_k, n_components, random_state,
       if(isnan(acc_no_leak), NULL, acc_no_leak) AS acc_no_leak,
       if(isnan(auc_no_leak), NULL, auc_no_leak) AS auc_no_leak,
       returncode, duration_sec, coalesce(stderr_tail, '') AS stderr_tail
FROM grid_log
