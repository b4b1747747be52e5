SELECT r.request_id, coalesce(x.n, 0) = 0 AS ok, coalesce(x.n, 0) AS nonpositive
FROM view_requests r LEFT JOIN (
    SELECT request_id, count(*) FILTER (WHERE in_entities AND value <= 0) AS n FROM req_rows GROUP BY request_id
) x USING (request_id)
