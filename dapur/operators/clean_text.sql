-- Customer names and notes trimmed, unescaped and HTML-escaped.
SELECT id,
  replace(replace(replace(replace(replace(
    regexp_replace(regexp_replace(customer_name, '^\s+|\s+$', '', 'g'), '\\(.)', '\1', 'gs'),
    '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;') AS customer_name,
  replace(replace(replace(replace(replace(
    regexp_replace(regexp_replace(notes, '^\s+|\s+$', '', 'g'), '\\(.)', '\1', 'gs'),
    '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;') AS notes
FROM pos_orders
