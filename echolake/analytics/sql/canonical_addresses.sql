-- Every address or name in the data, with its standard spelling and whether it is an address.
-- uses: silver_traceroute_hops
WITH spellings AS (
    SELECT unnest([dst_addr, dst_name]) AS spelled FROM bronze_measurements
    UNION SELECT unnest([dst_addr, hop_addr]) FROM silver_traceroute_hops
), expanded AS (
    SELECT spelled, 8 - len(regexp_extract_all(spelled, '[^:]+')) AS omitted,
           trim(replace(lower(spelled), '::', ':' || repeat('0:', omitted)), ':') AS whole,
           regexp_full_match(whole, '[0-9a-f]{1,4}(:[0-9a-f]{1,4}){7}') AS is_ipv6,
           regexp_replace(':' || whole, ':0{1,3}([0-9a-f])', ':\1', 'g') || ':' AS fenced,
           list_max(regexp_extract_all(fenced, ':(?:0:){2,}')) AS zeros,
           coalesce(regexp_replace(fenced, zeros, '::'), fenced) AS shortened
    FROM spellings
)
SELECT spelled,
       if(is_ipv6, regexp_replace(shortened, '^:([^:])|([^:]):$', '\1\2', 'g'), spelled) AS canonical,
       is_ipv6 OR regexp_full_match(spelled || '.', '((25[0-5]|(2[0-4]|1\d|[1-9]?)\d)\.){4}')
           AS is_address
FROM expanded
