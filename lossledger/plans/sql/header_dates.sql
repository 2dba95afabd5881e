SELECT DISTINCT url, fetched_at,
    try_strptime(regexp_extract(last_modified, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}'), '%d %b %Y')::DATE AS header_date,
    coalesce(header_date BETWEEN DATE '2022-02-24' AND DATE '2022-12-31', false) AS valid,
    CASE WHEN valid THEN header_date END AS event_date
FROM link_headers
