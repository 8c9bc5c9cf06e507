-- Per kind and posting month, the documents that were keyed in after the month had ended.
-- uses: all_headers
SELECT kind, year(doc_date)::INT AS year, month(doc_date)::INT AS number_month, count(*) AS documents,
       count(*) FILTER (days_late > 0) AS late_documents,
       coalesce(sum(doc_total_fc) FILTER (days_late > 0), 0) AS late_usd,
       list_sort(list(days_late))[(count(*) * 99 + 99) // 100] AS days_to_close, max(days_late) AS days_to_last
FROM (SELECT *, greatest(entered_at::DATE - last_day(doc_date), 0)::INT AS days_late FROM all_headers)
WHERE doc_date IS NOT NULL
GROUP BY ALL
