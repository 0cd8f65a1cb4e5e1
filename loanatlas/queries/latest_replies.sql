-- uses: advice_reply_parse
SELECT *
FROM advice_reply_parse
QUALIFY row_number() OVER (PARTITION BY cluster_key ORDER BY received_at DESC, reply_id DESC) = 1
