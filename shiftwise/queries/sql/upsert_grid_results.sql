SELECT search_id, cell_no, attempt_id, returncode,
       if(isnan(acc_no_leak), NULL, acc_no_leak) AS acc_no_leak,
       if(isnan(auc_no_leak), NULL, auc_no_leak) AS auc_no_leak,
       make_timestamp(epoch_us(finished_at)) AS finished_at
FROM grid_log
QUALIFY row_number() OVER (PARTITION BY search_id, cell_no ORDER BY finished_at DESC NULLS LAST, attempt_id DESC) = 1
