SELECT r.request_id, coalesce(x.sel, 0) AS selected_rows, coalesce(x.base, 0) AS base_rows
FROM view_requests r LEFT JOIN (
    SELECT request_id, count(*) FILTER (WHERE in_entities) AS sel, count(*) AS base FROM req_rows GROUP BY request_id
) x USING (request_id)
