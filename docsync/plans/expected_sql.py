"""Plain SQL statements of what the replication queries return.

Each constant is a complete query over views named after the tables (both companies in
one view each, as stored), written in a portable SQL dialect for an independent engine.
The tests run them and compare the results with the Spark jobs. They state the rules
directly (correlated EXISTS, one global ``row_number``) rather than the way the jobs
scale them out.
"""

from __future__ import annotations

from docsync.sources.schemas import NEVER_NULL

# Shared definitions -----------------------------------------------------------------
_PENDING = """
pending AS (
  SELECT DISTINCT h.book, h.doc_type, h.doc_no, h.internal_type, h.internal_no
  FROM stock_docs h
  WHERE h.company = 'B' AND rtrim(h.doc_type) = 'REM'
    AND EXISTS (SELECT 1 FROM fulfilments f
                WHERE f.company = 'B' AND f.order_book = 105
                  AND rtrim(f.internal_type) = rtrim(h.internal_type)
                  AND rtrim(f.internal_no) = rtrim(h.internal_no))
    AND NOT EXISTS (SELECT 1 FROM stock_docs t
                    WHERE t.company = 'A' AND rtrim(t.doc_type) = rtrim(h.doc_type)
                      AND rtrim(t.doc_no) = rtrim(h.doc_no))
)"""

_SAME_DOC = "{a}.book IS NOT DISTINCT FROM {b}.book AND {a}.doc_type = {b}.doc_type AND {a}.doc_no = {b}.doc_no"

_VALIDATION = _PENDING + """,
flagged AS (
  SELECT p.*, EXISTS (SELECT 1 FROM error_ledger l
                      WHERE rtrim(l.doc_type) = rtrim(p.doc_type)
                        AND rtrim(l.doc_no) = rtrim(p.doc_no)) AS already_alerted
  FROM pending p
),
headers AS (
  SELECT p.book, p.doc_type, p.doc_no, p.internal_type, p.internal_no,
         arg_max_null(h.customer_code, h.doc_id) AS customer_code,
         arg_max_null(h.address_id, h.doc_id) AS address_id
  FROM pending p JOIN stock_docs h
    ON h.company = 'B' AND h.book IS NOT DISTINCT FROM p.book AND h.doc_type = p.doc_type
   AND h.doc_no = p.doc_no AND h.internal_type = p.internal_type AND h.internal_no = p.internal_no
  GROUP BY ALL
),
doc_lines AS (
  SELECT p.book, p.doc_type, p.doc_no, l.item_code, l.warehouse_code
  FROM pending p JOIN stock_lines l
    ON l.company = 'B' AND rtrim(l.internal_type) = rtrim(p.internal_type)
   AND rtrim(l.internal_no) = rtrim(p.internal_no)
),
missing_items AS (
  SELECT DISTINCT book, doc_type, doc_no, 'missing_item' AS rule, item_code AS value
  FROM doc_lines d
  WHERE NOT EXISTS (SELECT 1 FROM articles a WHERE a.company = 'A' AND rtrim(a.item_code) = rtrim(d.item_code))
),
missing_warehouses AS (
  SELECT DISTINCT book, doc_type, doc_no, 'missing_warehouse' AS rule, warehouse_code AS value
  FROM doc_lines d
  WHERE NOT EXISTS (SELECT 1 FROM warehouses w WHERE w.company = 'A'
                    AND rtrim(w.warehouse_code) = rtrim(d.warehouse_code))
),
src_names AS (
  SELECT DISTINCT rtrim(customer_code) AS s_code, rtrim(legal_name) AS name_key
  FROM customers WHERE company = 'B' AND legal_name IS NOT NULL
),
cands AS (
  SELECT DISTINCT s.s_code, t.customer_code AS target_code
  FROM src_names s JOIN customers t
    ON t.company = 'A' AND t.legal_name IS NOT NULL AND rtrim(t.legal_name) = s.name_key
),
unmatched AS (
  SELECT book, doc_type, doc_no, 'source_customer_missing' AS rule, customer_code AS value
  FROM headers h
  WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.company = 'B'
                    AND rtrim(c.customer_code) = rtrim(h.customer_code))
  UNION ALL
  SELECT book, doc_type, doc_no, 'customer_not_in_target', customer_code
  FROM headers h
  WHERE EXISTS (SELECT 1 FROM customers c WHERE c.company = 'B'
                AND rtrim(c.customer_code) = rtrim(h.customer_code))
    AND NOT EXISTS (SELECT 1 FROM cands x WHERE x.s_code = rtrim(h.customer_code))
),
crosswalk AS (
  SELECT h.book, h.doc_type, h.doc_no, h.customer_code AS source_customer_code,
         max(x.target_code) AS target_customer_code,
         CAST(count(DISTINCT x.target_code) AS INTEGER) AS n_candidates
  FROM headers h JOIN cands x ON x.s_code = rtrim(h.customer_code)
  WHERE NOT EXISTS (SELECT 1 FROM unmatched u WHERE """ + _SAME_DOC.format(a="u", b="h") + """)
  GROUP BY ALL
),
doc_addr AS (
  SELECT h.*, x.target_customer_code, a.address_code AS source_address_code
  FROM headers h
  JOIN crosswalk x ON """ + _SAME_DOC.format(a="x", b="h") + """
  LEFT JOIN delivery_addresses a ON a.company = 'B' AND a.address_id = h.address_id
),
missing_addresses AS (
  SELECT DISTINCT * FROM (
    SELECT book, doc_type, doc_no, 'missing_address' AS rule, CAST(NULL AS VARCHAR) AS value
    FROM doc_addr WHERE source_address_code IS NULL
    UNION ALL
    SELECT d.book, d.doc_type, d.doc_no, 'missing_address', c.target_code
    FROM doc_addr d JOIN cands c ON c.s_code = rtrim(d.customer_code)
    WHERE d.source_address_code IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM delivery_addresses t
                      WHERE t.company = 'A' AND rtrim(t.customer_code) = rtrim(c.target_code)
                        AND rtrim(t.address_code) = rtrim(d.source_address_code))
  )
),
address_crosswalk AS (
  SELECT d.book, d.doc_type, d.doc_no, d.target_customer_code,
         d.source_address_code AS address_code, max(t.address_id) AS target_address_id
  FROM doc_addr d JOIN delivery_addresses t
    ON t.company = 'A' AND rtrim(t.customer_code) = rtrim(d.target_customer_code)
   AND rtrim(t.address_code) = rtrim(d.source_address_code)
  WHERE NOT EXISTS (SELECT 1 FROM missing_addresses m WHERE """ + _SAME_DOC.format(a="m", b="d") + """)
  GROUP BY ALL
),
errors AS (
  SELECT * FROM missing_items UNION ALL SELECT * FROM missing_warehouses
  UNION ALL SELECT * FROM unmatched UNION ALL SELECT * FROM missing_addresses
),
rule_messages AS (
  SELECT book, doc_type, doc_no, rule,
         CASE rule WHEN 'missing_item' THEN 0 WHEN 'missing_warehouse' THEN 1
                   WHEN 'source_customer_missing' THEN 2 WHEN 'customer_not_in_target' THEN 3
                   ELSE 4 END AS o,
         CASE rule WHEN 'missing_item' THEN 'Items missing in the target item master: '
                   WHEN 'missing_warehouse' THEN 'Warehouses missing in the target warehouse master: '
                   WHEN 'source_customer_missing' THEN 'Customer missing in the source customer master: '
                   WHEN 'customer_not_in_target' THEN 'No target customer has the legal name of customer: '
                   ELSE 'Delivery address missing for target customer: ' END
         || array_to_string(list_sort(list(DISTINCT coalesce(value, ''))), ', ') AS message
  FROM errors GROUP BY book, doc_type, doc_no, rule
),
error_report AS (
  SELECT book, doc_type, doc_no, list(rule ORDER BY o) AS rules, list(message ORDER BY o) AS messages
  FROM rule_messages GROUP BY ALL
),
split AS (
  SELECT f.book, f.doc_type, f.doc_no, f.internal_type, f.internal_no,
         NOT EXISTS (SELECT 1 FROM errors e WHERE """ + _SAME_DOC.format(a="e", b="f") + """) AS accepted,
         f.already_alerted
  FROM flagged f
)"""

_KEYS = _VALIDATION + """,
counters AS (
  SELECT rtrim(internal_type) AS c_type,
         max(CASE WHEN regexp_full_match(internal_no, '[0-9]+') THEN TRY_CAST(internal_no AS BIGINT) END) AS max_no
  FROM stock_docs WHERE company = 'A' GROUP BY 1
),
numbered AS (
  SELECT s.*, rtrim(s.internal_type) AS c_type,
         row_number() OVER (PARTITION BY rtrim(s.internal_type)
                            ORDER BY s.internal_no NULLS FIRST, s.book NULLS FIRST, s.doc_no NULLS FIRST) AS seq
  FROM split s WHERE s.accepted
),
internal_numbers AS (
  SELECT n.book, n.doc_type, n.doc_no, n.internal_type, n.internal_no, n.c_type, n.seq,
         lpad(CAST(coalesce(c.max_no, 0) + n.seq AS VARCHAR), 8, '0') AS new_internal_no
  FROM numbered n LEFT JOIN counters c ON c.c_type = n.c_type
),
type_offsets AS (
  SELECT c_type, sum(n) OVER (ORDER BY c_type NULLS FIRST) - n AS before
  FROM (SELECT c_type, count(*) AS n FROM internal_numbers GROUP BY 1)
),
key_map AS (
  SELECT i.book, i.doc_type, i.doc_no, i.internal_type, i.internal_no, i.new_internal_no,
         x.target_customer_code, ax.target_address_id,
         CAST((SELECT coalesce(max(doc_id), 0) FROM stock_docs) + o.before + i.seq AS BIGINT) AS new_doc_id
  FROM internal_numbers i
  JOIN type_offsets o ON o.c_type IS NOT DISTINCT FROM i.c_type
  JOIN crosswalk x ON """ + _SAME_DOC.format(a="x", b="i") + """
  JOIN address_crosswalk ax ON """ + _SAME_DOC.format(a="ax", b="i") + """
),
linked AS (
  SELECT l.order_book, rtrim(l.order_no) AS o_key,
         arg_min(k.target_customer_code, (k.internal_type, k.internal_no)) AS order_customer_code
  FROM order_doc_links l JOIN key_map k
    ON l.company = 'B' AND rtrim(l.doc_type) = rtrim(k.doc_type) AND rtrim(l.doc_no) = rtrim(k.doc_no)
  GROUP BY 1, 2
),
copied_lines AS (
  SELECT DISTINCT l.line_id, 'A' AS company, l.internal_type, k.new_internal_no AS internal_no, l.line_no,
         l.item_code, l.warehouse_code, l.direction, l.qty, l.unit_price, a.target_item_id AS item_id,
         k.new_doc_id AS doc_id, l.description
  FROM stock_lines l
  JOIN key_map k ON l.company = 'B' AND rtrim(l.internal_type) = rtrim(k.internal_type)
                AND rtrim(l.internal_no) = rtrim(k.internal_no)
  JOIN (SELECT rtrim(item_code) AS i_code, max(item_id) AS target_item_id
        FROM articles WHERE company = 'A' GROUP BY 1) a ON a.i_code = rtrim(l.item_code)
  WHERE EXISTS (SELECT 1 FROM warehouses w WHERE w.company = 'A'
                AND rtrim(w.warehouse_code) = rtrim(l.warehouse_code))
    AND NOT EXISTS (SELECT 1 FROM stock_lines t WHERE t.company = 'A'
                    AND rtrim(t.internal_type) = rtrim(k.internal_type)
                    AND rtrim(t.internal_no) = rtrim(k.new_internal_no))
),
copied_moves AS (
  SELECT DISTINCT m.lot_move_id, 'A' AS company, m.internal_type, k.new_internal_no AS internal_no,
         m.line_no, m.item_code, m.warehouse_code, m.lot_no, m.qty
  FROM lot_moves m
  JOIN key_map k ON m.company = 'B' AND rtrim(m.internal_type) = rtrim(k.internal_type)
                AND rtrim(m.internal_no) = rtrim(k.internal_no)
  WHERE EXISTS (SELECT 1 FROM articles a WHERE a.company = 'A' AND rtrim(a.item_code) = rtrim(m.item_code))
    AND EXISTS (SELECT 1 FROM warehouses w WHERE w.company = 'A'
                AND rtrim(w.warehouse_code) = rtrim(m.warehouse_code))
    AND NOT EXISTS (SELECT 1 FROM lot_moves t WHERE t.company = 'A'
                    AND rtrim(t.internal_type) = rtrim(k.internal_type)
                    AND rtrim(t.internal_no) = rtrim(k.new_internal_no))
),
affected AS (
  SELECT DISTINCT l.item_code FROM stock_lines l
  WHERE l.company = 'B' AND l.item_code IS NOT NULL
    AND EXISTS (SELECT 1 FROM key_map k WHERE rtrim(l.internal_type) = rtrim(k.internal_type)
                AND rtrim(l.internal_no) = rtrim(k.internal_no))
)"""


def _with(defs: str, body: str) -> str:
    return "WITH " + defs.strip() + "\n" + body.strip() + "\n"


_DOC = "book, doc_type, doc_no"

PENDING_DOCUMENTS = _with(_PENDING, "SELECT * FROM pending")

PENDING_DOCUMENTS_BY_BOOK = """
SELECT DISTINCT h.book, h.doc_type, h.doc_no, h.internal_type, h.internal_no
FROM stock_docs h
WHERE h.company = 'B' AND rtrim(h.doc_type) = 'REM'
  AND EXISTS (SELECT 1 FROM fulfilments f
              WHERE f.company = 'B' AND f.order_book = 105
                AND rtrim(f.internal_type) = rtrim(h.internal_type)
                AND rtrim(f.internal_no) = rtrim(h.internal_no))
  AND NOT EXISTS (SELECT 1 FROM stock_docs t
                  WHERE t.company = 'A' AND t.book = h.book AND rtrim(t.doc_type) = rtrim(h.doc_type)
                    AND rtrim(t.doc_no) = rtrim(h.doc_no))
"""

FLAG_KNOWN_ERRORS = _with(_VALIDATION, "SELECT * FROM flagged")
MISSING_ITEMS = _with(_VALIDATION, "SELECT * FROM missing_items")
MISSING_WAREHOUSES = _with(_VALIDATION, "SELECT * FROM missing_warehouses")
UNMATCHED_CUSTOMERS = _with(_VALIDATION, "SELECT * FROM unmatched")
CUSTOMER_CROSSWALK = _with(_VALIDATION, "SELECT * FROM crosswalk")
MISSING_ADDRESSES = _with(_VALIDATION, "SELECT * FROM missing_addresses")
ADDRESS_CROSSWALK = _with(_VALIDATION, "SELECT * FROM address_crosswalk")
ERROR_REPORT = _with(_VALIDATION, "SELECT * FROM error_report")
SPLIT_VALID_DOCUMENTS = _with(_VALIDATION, "SELECT * FROM split")
REJECTION_SUMMARY = _with(_VALIDATION, """
SELECT rule, count(DISTINCT (book, doc_type, doc_no)) AS documents, count(DISTINCT value) AS "values"
FROM errors GROUP BY rule""")
TOP_BLOCKING_ITEMS = _with(_VALIDATION, """
SELECT CAST(row_number() OVER (ORDER BY documents DESC, item_code ASC) AS INTEGER) AS rank, item_code, documents
FROM (SELECT value AS item_code, count(DISTINCT (book, doc_type, doc_no)) AS documents
      FROM missing_items WHERE value IS NOT NULL GROUP BY 1)
ORDER BY documents DESC, item_code ASC LIMIT 20""")
RECORD_ERRORS = _with(_VALIDATION, """
SELECT DISTINCT book, doc_type, doc_no, TIMESTAMP '2024-12-31 12:00:00' AS alerted_at
FROM split WHERE NOT accepted AND NOT already_alerted""")
ALERT_OUTBOX = _with(_VALIDATION, """
SELECT s.book, s.doc_type, s.doc_no, r.recipient,
       'Delivery note ' || s.doc_no || ' could not be replicated' AS subject,
       'The delivery note ' || s.doc_no || ' was not copied to the target company:<br>'
         || array_to_string(coalesce(e.messages, []), '<br>') AS body
FROM (SELECT DISTINCT book, doc_type, doc_no FROM split WHERE NOT accepted AND NOT already_alerted) s
LEFT JOIN error_report e ON """ + _SAME_DOC.format(a="e", b="s") + """
CROSS JOIN (VALUES ('stock@example.test'), ('sync@example.test')) r(recipient)""")

ASSIGN_INTERNAL_NUMBERS = _with(_KEYS, f"SELECT {_DOC}, internal_type, internal_no, new_internal_no FROM internal_numbers")
DOCUMENT_KEY_MAP = _with(_KEYS, "SELECT * FROM key_map")
AFFECTED_ITEMS = _with(_KEYS, "SELECT * FROM affected")

COPY_STOCK_DOCS = _with(_KEYS, """
SELECT k.new_doc_id AS doc_id, 'A' AS company, h.book, h.doc_type, h.doc_no, h.internal_type,
       k.new_internal_no AS internal_no, k.target_customer_code AS customer_code,
       k.target_address_id AS address_id, h.doc_date, h.entered_at, h.total, h.status, h.exported,
       h.user_name, h.notes
FROM (SELECT DISTINCT * FROM stock_docs WHERE company = 'B') h
JOIN key_map k ON h.book IS NOT DISTINCT FROM k.book AND h.doc_type = k.doc_type AND h.doc_no = k.doc_no
              AND h.internal_type = k.internal_type AND h.internal_no = k.internal_no
WHERE NOT EXISTS (SELECT 1 FROM stock_docs t WHERE t.company = 'A' AND t.book = h.book
                  AND rtrim(t.doc_type) = rtrim(h.doc_type) AND rtrim(t.doc_no) = rtrim(h.doc_no))""")

COPY_STOCK_LINES = _with(_KEYS, """
SELECT CAST((SELECT coalesce(max(line_id), 0) FROM stock_lines)
            + row_number() OVER (ORDER BY internal_type NULLS FIRST, internal_no NULLS FIRST,
                                          line_no NULLS FIRST, line_id NULLS FIRST) AS BIGINT) AS line_id,
       company, internal_type, internal_no, line_no, item_code, warehouse_code, direction, qty,
       unit_price, item_id, doc_id, description
FROM copied_lines""")

COPY_LOT_MOVES = _with(_KEYS, """
SELECT CAST((SELECT coalesce(max(lot_move_id), 0) FROM lot_moves)
            + row_number() OVER (ORDER BY internal_type NULLS FIRST, internal_no NULLS FIRST,
                                          line_no NULLS FIRST, lot_move_id NULLS FIRST) AS BIGINT) AS lot_move_id,
       company, internal_type, internal_no, line_no, item_code, warehouse_code, lot_no, qty
FROM copied_moves""")

COPY_SALES_ORDERS = _with(_KEYS, """
SELECT CAST((SELECT coalesce(max(order_id), 0) FROM sales_orders)
            + row_number() OVER (ORDER BY order_book NULLS FIRST, order_no NULLS FIRST) AS BIGINT) AS order_id,
       'A' AS company, order_book, order_no, customer_code, address_id, order_date, status,
       web_order_id, notes
FROM (
  SELECT s.order_book, arg_max(s.order_no, s.order_id) AS order_no,
         any_value(x.order_customer_code) AS customer_code,
         arg_max_null(s.address_id, s.order_id) AS address_id, arg_max(s.order_date, s.order_id) AS order_date,
         arg_max(s.status, s.order_id) AS status, arg_max_null(s.web_order_id, s.order_id) AS web_order_id,
         arg_max_null(s.notes, s.order_id) AS notes
  FROM (SELECT DISTINCT * FROM sales_orders WHERE company = 'B') s
  JOIN linked x ON x.order_book = s.order_book AND x.o_key = rtrim(s.order_no)
  GROUP BY s.order_book, rtrim(s.order_no)
) o
WHERE NOT EXISTS (SELECT 1 FROM sales_orders t WHERE t.company = 'A' AND t.order_book = o.order_book
                  AND rtrim(t.order_no) = rtrim(o.order_no))""")

COPY_ORDER_LINES = _with(_KEYS, """
SELECT CAST((SELECT coalesce(max(order_line_id), 0) FROM order_lines)
            + row_number() OVER (ORDER BY order_book NULLS FIRST, order_no NULLS FIRST,
                                          order_line_no NULLS FIRST, order_line_id NULLS FIRST) AS BIGINT) AS order_line_id,
       'A' AS company, order_book, order_no, order_line_no, item_code, qty_ordered, unit_price
FROM (SELECT DISTINCT * FROM order_lines WHERE company = 'B') l
WHERE EXISTS (SELECT 1 FROM linked x WHERE x.order_book = l.order_book AND x.o_key = rtrim(l.order_no))
  AND NOT EXISTS (SELECT 1 FROM order_lines t WHERE t.company = 'A' AND t.order_book = l.order_book
                  AND rtrim(t.order_no) = rtrim(l.order_no) AND t.order_line_no = l.order_line_no)""")

COPY_FULFILMENTS = _with(_KEYS, """
SELECT CAST((SELECT coalesce(max(fulfilment_id), 0) FROM fulfilments)
            + row_number() OVER (ORDER BY internal_type NULLS FIRST, internal_no NULLS FIRST,
                                          line_no NULLS FIRST, order_book NULLS FIRST, order_no NULLS FIRST,
                                          order_line_no NULLS FIRST, fulfilment_id NULLS FIRST) AS BIGINT) AS fulfilment_id,
       company, internal_type, internal_no, line_no, order_book, order_no, order_line_no, qty
FROM (
  SELECT DISTINCT f.fulfilment_id, 'A' AS company, f.internal_type, k.new_internal_no AS internal_no,
         f.line_no, f.order_book, f.order_no, f.order_line_no, f.qty
  FROM fulfilments f
  JOIN key_map k ON f.company = 'B' AND rtrim(f.internal_type) = rtrim(k.internal_type)
                AND rtrim(f.internal_no) = rtrim(k.internal_no)
  WHERE NOT EXISTS (SELECT 1 FROM fulfilments t WHERE t.company = 'A'
                    AND rtrim(t.internal_type) = rtrim(f.internal_type)
                    AND rtrim(t.internal_no) = rtrim(k.new_internal_no) AND t.line_no = f.line_no
                    AND t.order_book = f.order_book AND rtrim(t.order_no) = rtrim(f.order_no)
                    AND t.order_line_no = f.order_line_no)
)""")

COPY_ORDER_DOC_LINKS = _with(_KEYS, """
SELECT CAST((SELECT coalesce(max(link_id), 0) FROM order_doc_links)
            + row_number() OVER (ORDER BY doc_type NULLS FIRST, doc_no NULLS FIRST, order_book NULLS FIRST,
                                          order_no NULLS FIRST) AS BIGINT) AS link_id,
       'A' AS company, doc_type, doc_no, order_book, order_no, customer_code
FROM (
  SELECT DISTINCT l.doc_type, l.doc_no, l.order_book, l.order_no, d.customer_code
  FROM order_doc_links l
  JOIN (SELECT rtrim(doc_type) AS m_dtype, rtrim(doc_no) AS m_dno,
               arg_min(target_customer_code, (internal_type, internal_no)) AS customer_code
        FROM key_map GROUP BY 1, 2) d
    ON l.company = 'B' AND rtrim(l.doc_type) = d.m_dtype AND rtrim(l.doc_no) = d.m_dno
  WHERE NOT EXISTS (SELECT 1 FROM order_doc_links t WHERE t.company = 'A'
                    AND rtrim(t.doc_type) = rtrim(l.doc_type) AND rtrim(t.doc_no) = rtrim(l.doc_no)
                    AND t.order_book = l.order_book AND rtrim(t.order_no) = rtrim(l.order_no))
)""")

RECOMPUTE_STOCK_BALANCES = _with(_KEYS, """
SELECT item_code, warehouse_code,
       sum(CASE WHEN direction IS NOT DISTINCT FROM 'E' THEN qty ELSE -qty END) AS qty
FROM (SELECT DISTINCT * FROM (
        SELECT * FROM stock_lines WHERE company = 'A'
        UNION ALL
        SELECT (SELECT coalesce(max(line_id), 0) FROM stock_lines)
                 + row_number() OVER (ORDER BY internal_type NULLS FIRST, internal_no NULLS FIRST,
                                               line_no NULLS FIRST, line_id NULLS FIRST),
               company, internal_type, internal_no, line_no, item_code, warehouse_code, direction, qty,
               unit_price, item_id, doc_id, description
        FROM copied_lines)) l
WHERE EXISTS (SELECT 1 FROM affected a WHERE rtrim(a.item_code) = rtrim(l.item_code))
GROUP BY item_code, warehouse_code""")

RECOMPUTE_LOT_BALANCES = _with(_KEYS + """,
all_lines AS (
  SELECT DISTINCT * FROM (
    SELECT * FROM stock_lines WHERE company = 'A'
    UNION ALL
    SELECT (SELECT coalesce(max(line_id), 0) FROM stock_lines)
             + row_number() OVER (ORDER BY internal_type NULLS FIRST, internal_no NULLS FIRST,
                                           line_no NULLS FIRST, line_id NULLS FIRST),
           company, internal_type, internal_no, line_no, item_code, warehouse_code, direction, qty,
           unit_price, item_id, doc_id, description
    FROM copied_lines)
),
all_moves AS (
  SELECT DISTINCT * FROM (
    SELECT * FROM lot_moves WHERE company = 'A'
    UNION ALL
    SELECT (SELECT coalesce(max(lot_move_id), 0) FROM lot_moves)
             + row_number() OVER (ORDER BY internal_type NULLS FIRST, internal_no NULLS FIRST,
                                           line_no NULLS FIRST, lot_move_id NULLS FIRST),
           company, internal_type, internal_no, line_no, item_code, warehouse_code, lot_no, qty
    FROM copied_moves)
)""", """
SELECT m.item_code, m.warehouse_code, m.lot_no,
       sum(CASE WHEN l.direction IS NOT DISTINCT FROM 'E' THEN m.qty ELSE -m.qty END) AS qty
FROM all_moves m JOIN all_lines l
  ON rtrim(l.internal_type) = rtrim(m.internal_type) AND rtrim(l.internal_no) = rtrim(m.internal_no)
 AND l.line_no = m.line_no
WHERE EXISTS (SELECT 1 FROM affected a WHERE rtrim(a.item_code) = rtrim(m.item_code))
GROUP BY m.item_code, m.warehouse_code, m.lot_no""")


# Movement and order reports -----------------------------------------------------------
_DISTINCT_LINES = "(SELECT DISTINCT * FROM stock_lines)"
_DISTINCT_MOVES = "(SELECT DISTINCT * FROM lot_moves)"

STOCK_BALANCE_SNAPSHOT = f"""
SELECT company, item_code, warehouse_code,
       sum(CASE WHEN direction IS NOT DISTINCT FROM 'E' THEN qty ELSE -qty END) AS qty,
       count(*) AS lines
FROM {_DISTINCT_LINES} l
GROUP BY company, item_code, warehouse_code"""

NEGATIVE_STOCK = f"""
SELECT company, item_code, warehouse_code, qty
FROM ({STOCK_BALANCE_SNAPSHOT}) s
WHERE qty < 0"""

LOT_BALANCE_SNAPSHOT = f"""
SELECT m.company, m.item_code, m.warehouse_code, m.lot_no,
       sum(CASE WHEN l.direction IS NOT DISTINCT FROM 'E' THEN m.qty ELSE -m.qty END) AS qty
FROM {_DISTINCT_MOVES} m JOIN {_DISTINCT_LINES} l
  ON l.company = m.company AND l.internal_type = m.internal_type AND l.internal_no = m.internal_no
 AND l.line_no = m.line_no
GROUP BY m.company, m.item_code, m.warehouse_code, m.lot_no"""

LOT_LINE_MISMATCH = f"""
SELECT m.company, m.internal_type, m.internal_no, m.line_no, l.line_qty, m.lot_qty
FROM (SELECT company, internal_type, internal_no, line_no, sum(qty) AS lot_qty
      FROM {_DISTINCT_MOVES} GROUP BY ALL) m
LEFT JOIN (SELECT company, internal_type, internal_no, line_no, sum(qty) AS line_qty
           FROM {_DISTINCT_LINES} GROUP BY ALL) l
  ON l.company = m.company AND l.internal_type = m.internal_type AND l.internal_no = m.internal_no
 AND l.line_no = m.line_no
WHERE l.line_qty IS NULL OR l.line_qty <> m.lot_qty"""

DAILY_STOCK_MOVEMENT = f"""
SELECT company, item_code, warehouse_code, day,
       coalesce(qty_in, 0) AS qty_in, coalesce(qty_out, 0) AS qty_out,
       coalesce(qty_in, 0) - coalesce(qty_out, 0) AS net
FROM (
  SELECT l.company, l.item_code, l.warehouse_code, CAST(h.doc_date AS DATE) AS day,
         sum(CASE WHEN l.direction IS NOT DISTINCT FROM 'E' THEN l.qty END) AS qty_in,
         sum(CASE WHEN l.direction IS NOT DISTINCT FROM 'E' THEN NULL ELSE l.qty END) AS qty_out
  FROM {_DISTINCT_LINES} l
  JOIN (SELECT company, internal_type, internal_no, min(doc_date) AS doc_date
        FROM stock_docs GROUP BY ALL) h
    ON h.company = l.company AND h.internal_type = l.internal_type AND h.internal_no = l.internal_no
  WHERE l.qty IS NOT NULL
  GROUP BY ALL
)"""

RUNNING_STOCK_BALANCE = f"""
SELECT company, item_code, warehouse_code, day, net,
       sum(net) OVER (PARTITION BY company, item_code, warehouse_code ORDER BY day
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM ({DAILY_STOCK_MOVEMENT})"""

ORDER_LINE_FULFILMENT = """
SELECT o.company, o.order_book, o.order_no, o.order_line_no, o.qty_ordered,
       coalesce(f.qty, 0) AS qty_delivered, o.qty_ordered - coalesce(f.qty, 0) AS outstanding
FROM (SELECT company, order_book, order_no, order_line_no, sum(qty_ordered) AS qty_ordered
      FROM (SELECT DISTINCT * FROM order_lines) GROUP BY ALL) o
LEFT JOIN (SELECT company, order_book, order_no, order_line_no, sum(qty) AS qty
           FROM (SELECT DISTINCT * FROM fulfilments) GROUP BY ALL) f
  ON f.company = o.company AND f.order_book = o.order_book AND f.order_no = o.order_no
 AND f.order_line_no = o.order_line_no"""

ORDER_BACKLOG_BY_CUSTOMER = f"""
SELECT s.customer_code AS customer_code, b.company, count(*) AS lines, sum(b.outstanding) AS qty,
       CAST(sum(b.outstanding * p.unit_price) AS DECIMAL(38,7)) AS value
FROM ({ORDER_LINE_FULFILMENT}) b
JOIN (SELECT company, order_book, order_no, arg_max(customer_code, order_id) AS customer_code
      FROM sales_orders GROUP BY ALL) s
  ON s.company = b.company AND s.order_book = b.order_book AND s.order_no = b.order_no
JOIN (SELECT company, order_book, order_no, order_line_no, max(unit_price) AS unit_price
      FROM order_lines GROUP BY ALL) p
  ON p.company = b.company AND p.order_book = b.order_book AND p.order_no = b.order_no
 AND p.order_line_no = b.order_line_no
WHERE b.outstanding > 0
GROUP BY b.company, s.customer_code"""

MISSING_ITEMS_ALL = """
SELECT item_code, count(*) AS lines, count(DISTINCT (internal_type, internal_no)) AS documents
FROM (SELECT DISTINCT * FROM stock_lines) l
WHERE company = 'B' AND item_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM articles a WHERE a.company = 'A' AND rtrim(a.item_code) = rtrim(l.item_code))
GROUP BY item_code"""



# Data quality ---------------------------------------------------------------------------
def _surplus(table: str) -> str:
    """Rows minus distinct rows per company of one table; grouping by every column makes
    equal rows, NULL equal to NULL, one group."""
    company = "CAST(NULL AS VARCHAR)" if table == "error_ledger" else "company"
    return (
        f"SELECT '{table}' AS table_name, company, CAST(sum(n) - count(*) AS BIGINT) AS surplus\n"
        f"FROM (SELECT {company} AS company, n FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL))\n"
        f"GROUP BY company"
    )


EXACT_DUPLICATE_ROWS = "\nUNION ALL\n".join(
    _surplus(t) for t in ("stock_docs", "stock_lines", "lot_moves", "sales_orders", "order_lines",
                          "fulfilments", "order_doc_links", "customers", "error_ledger")
)

ORPHAN_STOCK_LINES = """
SELECT DISTINCT line_id, company, internal_type, internal_no, line_no
FROM stock_lines l
WHERE NOT EXISTS (SELECT 1 FROM stock_docs h WHERE h.company = l.company
                  AND rtrim(h.internal_type) = rtrim(l.internal_type)
                  AND rtrim(h.internal_no) = rtrim(l.internal_no))"""

ORPHAN_FULFILMENTS = """
SELECT * FROM (
  SELECT DISTINCT f.fulfilment_id, f.company,
         NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.company = f.company AND o.order_book = f.order_book
                     AND o.order_no = f.order_no AND o.order_line_no = f.order_line_no) AS no_order_line,
         NOT EXISTS (SELECT 1 FROM stock_lines s WHERE s.company = f.company
                     AND s.internal_type = f.internal_type AND s.internal_no = f.internal_no
                     AND s.line_no = f.line_no) AS no_stock_line
  FROM fulfilments f)
WHERE no_order_line OR no_stock_line"""

ORPHAN_DOCUMENT_REFERENCES = """
SELECT * FROM (
  SELECT DISTINCT h.doc_id, h.company,
         h.customer_code IS NULL OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.company = h.company
                                                AND c.customer_code = h.customer_code) AS bad_customer,
         h.address_id IS NULL OR NOT EXISTS (SELECT 1 FROM delivery_addresses a WHERE a.company = h.company
                                             AND a.address_id = h.address_id) AS bad_address
  FROM stock_docs h)
WHERE bad_customer OR bad_address"""

QUARANTINE_BAD_LINES = """
SELECT line_id, company, reasons FROM (
  SELECT DISTINCT line_id, company,
         list_filter([CASE WHEN item_code IS NULL THEN 'null_item' END,
                      CASE WHEN qty IS NULL THEN 'null_qty' END,
                      CASE WHEN qty < 0 THEN 'negative_qty' END,
                      CASE WHEN direction IS NULL OR direction NOT IN ('E', 'S') THEN 'bad_direction' END],
                     lambda x: x IS NOT NULL) AS reasons
  FROM stock_lines)
WHERE len(reasons) > 0"""

CONFLICTING_HEADERS = """
WITH d AS (SELECT DISTINCT * FROM stock_docs),
k AS (
  SELECT company, 'business' AS key_kind,
         concat_ws('|', coalesce(CAST(book AS VARCHAR), ''), coalesce(doc_type, ''), coalesce(doc_no, '')) AS key
  FROM d
  UNION ALL
  SELECT company, 'internal', concat_ws('|', coalesce(internal_type, ''), coalesce(internal_no, '')) FROM d
)
SELECT company, key_kind, key, count(*) AS headers FROM k GROUP BY ALL HAVING count(*) >= 2"""

STALE_LEDGER_ENTRIES = """
SELECT DISTINCT l.book, l.doc_type, l.doc_no, l.alerted_at
FROM error_ledger l
WHERE EXISTS (SELECT 1 FROM stock_docs t WHERE t.company = 'A'
              AND rtrim(t.doc_type) = rtrim(l.doc_type) AND rtrim(t.doc_no) = rtrim(l.doc_no))"""

LEDGER_LATEST_ALERTS = """
SELECT book, doc_type, doc_no, min(alerted_at) AS first_alert, max(alerted_at) AS last_alert,
       count(DISTINCT alerted_at) AS alerts
FROM error_ledger GROUP BY ALL"""


# Masters, numbering and backlog ----------------------------------------------------------
_ALL_DIGITS = "regexp_full_match({c}, '[0-9]+')"

CUSTOMER_CROSSWALK_ALL = """
SELECT s.customer_code AS source_customer_code, max(c.t_code) AS target_customer_code,
       CAST(count(DISTINCT c.t_code) AS INT) AS n_candidates
FROM (SELECT DISTINCT customer_code FROM customers WHERE company = 'B') s
LEFT JOIN (SELECT DISTINCT a.customer_code AS s_code, b.customer_code AS t_code
           FROM customers a JOIN customers b
             ON a.company = 'B' AND b.company = 'A' AND rtrim(a.legal_name) = rtrim(b.legal_name)) c
  ON c.s_code = s.customer_code
GROUP BY s.customer_code"""

ADDRESS_CROSSWALK_ALL = f"""
SELECT a.address_id, a.address_code, x.target_customer_code,
       (SELECT max(t.address_id) FROM delivery_addresses t
        WHERE t.company = 'A' AND rtrim(t.customer_code) = rtrim(x.target_customer_code)
          AND rtrim(t.address_code) = rtrim(a.address_code)) AS target_address_id
FROM delivery_addresses a
LEFT JOIN ({CUSTOMER_CROSSWALK_ALL}) x ON x.source_customer_code = a.customer_code
WHERE a.company = 'B'"""

NAME_MATCH_CANDIDATES = f"""
SELECT DISTINCT s.customer_code AS source_customer_code, t.customer_code AS target_customer_code
FROM customers s JOIN customers t
  ON s.company = 'B' AND t.company = 'A' AND lower(trim(s.legal_name)) = lower(trim(t.legal_name))
WHERE s.customer_code IN (SELECT source_customer_code FROM ({CUSTOMER_CROSSWALK_ALL}) WHERE n_candidates = 0)"""

CUSTOMER_NAMESAKES = """
SELECT rtrim(legal_name) AS legal_name, count(DISTINCT customer_code) AS n_customers,
       list_sort(list(DISTINCT customer_code)) AS codes
FROM customers
WHERE company = 'A' AND legal_name IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT customer_code) >= 2"""

TARGET_NUMBERING_GAPS = f"""
WITH n AS (
  SELECT DISTINCT internal_type, CAST(internal_no AS BIGINT) AS n
  FROM stock_docs WHERE company = 'A' AND {_ALL_DIGITS.format(c="internal_no")}
),
s AS (SELECT internal_type, n, lead(n) OVER (PARTITION BY internal_type ORDER BY n) AS nx FROM n)
SELECT internal_type, n + 1 AS gap_start, nx - 1 AS gap_end, nx - n - 1 AS missing
FROM s WHERE nx > n + 1"""

INTERNAL_NUMBER_CAPACITY = f"""
SELECT internal_type, max_no, 99999999 - max_no AS remaining, non_numeric
FROM (
  SELECT internal_type,
         coalesce(max(CASE WHEN {_ALL_DIGITS.format(c="internal_no")} THEN TRY_CAST(internal_no AS BIGINT) END), 0)
           AS max_no,
         count(DISTINCT CASE WHEN NOT {_ALL_DIGITS.format(c="internal_no")} THEN internal_no END) AS non_numeric
  FROM stock_docs WHERE company = 'A' GROUP BY internal_type
)"""

REPLICATION_LAG = """
SELECT CAST(date_trunc('month', doc_date) AS DATE) AS month,
       count(DISTINCT (book, doc_type, doc_no)) AS source_docs,
       count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM stock_docs t WHERE t.company = 'A'
                                        AND rtrim(t.doc_type) = rtrim(h.doc_type)
                                        AND rtrim(t.doc_no) = rtrim(h.doc_no))
                           THEN (book, doc_type, doc_no) END) AS replicated
FROM stock_docs h
WHERE company = 'B' AND rtrim(doc_type) = 'REM'
GROUP BY 1"""

_PENDING_HEADER_ROWS = """
pending_rows AS (
  SELECT p.book, p.doc_type, p.doc_no, p.internal_type, p.internal_no, h.doc_date, h.entered_at, h.total
  FROM pending p JOIN stock_docs h
    ON h.company = 'B' AND h.book IS NOT DISTINCT FROM p.book AND h.doc_type = p.doc_type
   AND h.doc_no = p.doc_no AND h.internal_type = p.internal_type AND h.internal_no = p.internal_no
)"""

PENDING_BACKLOG_BY_MONTH = f"""
WITH {_PENDING}, {_PENDING_HEADER_ROWS},
per_doc AS (
  SELECT book, doc_type, doc_no, internal_type, internal_no, min(doc_date) AS doc_date,
         max(total) AS total, min(entered_at) AS entered_at
  FROM pending_rows GROUP BY ALL
)
SELECT CAST(date_trunc('month', doc_date) AS DATE) AS month, count(*) AS documents, sum(total) AS total,
       min(entered_at) AS oldest_entered
FROM per_doc GROUP BY 1"""

LATE_ARRIVING_DOCUMENTS = f"""
WITH {_PENDING}, {_PENDING_HEADER_ROWS}
SELECT book, doc_type, doc_no,
       CAST(max(floor((epoch_us(entered_at) - epoch_us(doc_date)) / 86400000000)) AS INT) AS lag_days
FROM pending_rows
WHERE entered_at > doc_date + INTERVAL 30 DAY
GROUP BY ALL"""

REPLICATED_DOCUMENT_DIFF = """
WITH h AS (SELECT DISTINCT * FROM stock_docs),
l AS (SELECT DISTINCT * FROM stock_lines),
hx AS (
  SELECT h.company, h.book, h.doc_type, h.doc_no, h.total,
         (SELECT count(*) FROM l WHERE l.company = h.company AND l.internal_type = h.internal_type
            AND l.internal_no = h.internal_no) AS n_lines,
         (SELECT sum(l.qty) FROM l WHERE l.company = h.company AND l.internal_type = h.internal_type
            AND l.internal_no = h.internal_no) AS sum_qty
  FROM h
)
SELECT s.book, s.doc_type, s.doc_no, s.n_lines AS source_lines, t.n_lines AS target_lines,
       s.sum_qty AS source_qty, t.sum_qty AS target_qty, s.total AS source_total, t.total AS target_total
FROM hx s JOIN hx t
  ON s.company = 'B' AND t.company = 'A' AND s.book = t.book AND s.doc_type = t.doc_type AND s.doc_no = t.doc_no
WHERE s.n_lines <> t.n_lines OR s.sum_qty IS DISTINCT FROM t.sum_qty OR s.total IS DISTINCT FROM t.total"""

# At the default run time (midday) the expiry step leaves the ledger as it is.
EXPIRE_ERROR_LEDGER = "SELECT book, doc_type, doc_no, alerted_at FROM error_ledger"


def _load_counts(table: str) -> str:
    company = "CAST(NULL AS VARCHAR)" if table == "error_ledger" else "company"
    bad = " OR ".join(f"{c} IS NULL" for c in NEVER_NULL.get(table, ())) or "FALSE"
    return (
        f"SELECT '{table}' AS table_name, {company} AS company, sum(n) AS rows, count(*) AS distinct_rows,\n"
        f"       sum(CASE WHEN {bad} THEN n ELSE 0 END) AS null_keys\n"
        f"FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY 2"
    )


LOAD_COMPANY_TABLES = "\nUNION ALL\n".join(
    _load_counts(t) for t in ("stock_docs", "stock_lines", "lot_moves", "sales_orders", "order_lines",
                              "fulfilments", "order_doc_links", "articles", "warehouses", "customers",
                              "delivery_addresses", "error_ledger")
)

ORDER_DELIVERY_LATENCY = """
WITH o AS (
  SELECT company, order_book, order_no, min(order_date) AS order_date,
         arg_max(customer_code, order_id) AS customer_code
  FROM sales_orders GROUP BY ALL
),
h AS (SELECT company, internal_type, internal_no, min(doc_date) AS doc_date FROM stock_docs GROUP BY ALL),
d AS (
  SELECT f.company, f.order_book, f.order_no, f.order_line_no, min(h.doc_date) AS first_delivery
  FROM fulfilments f JOIN h
    ON h.company = f.company AND h.internal_type = f.internal_type AND h.internal_no = f.internal_no
  GROUP BY ALL
)
SELECT company, customer_code, count(*) AS lines, avg(days) AS avg_days, CAST(max(days) AS INT) AS max_days
FROM (
  SELECT d.company, o.customer_code,
         date_diff('day', CAST(o.order_date AS DATE), CAST(d.first_delivery AS DATE)) AS days
  FROM d JOIN o ON o.company = d.company AND o.order_book = d.order_book AND o.order_no = d.order_no
)
GROUP BY company, customer_code"""

LOT_RECALL = """
WITH moves AS (
  SELECT DISTINCT m.* FROM lot_moves m
  WHERE m.lot_no IS NOT NULL AND EXISTS (
    SELECT 1 FROM stock_lines l WHERE l.company = m.company AND l.internal_type = m.internal_type
      AND l.internal_no = m.internal_no AND l.line_no = m.line_no AND l.direction IS DISTINCT FROM 'E')),
heads AS (
  SELECT * FROM stock_docs h WHERE company = 'A' OR NOT EXISTS (
    SELECT 1 FROM stock_docs t WHERE t.company = 'A' AND t.doc_type = h.doc_type AND t.doc_no = h.doc_no)),
once AS (
  SELECT m.lot_no, m.item_code, m.company, h.doc_type, h.doc_no, h.customer_code, m.lot_move_id, m.qty,
         min(h.doc_date) AS doc_date
  FROM moves m JOIN heads h USING (company, internal_type, internal_no) GROUP BY ALL),
expiry AS (
  SELECT lot_no, max(expires_at) AS expires_at FROM lots_serials WHERE table_name = 'lots' GROUP BY lot_no)
SELECT o.lot_no, item_code, company, doc_type, doc_no, customer_code, sum(qty) AS qty,
       CAST(min(doc_date) AS DATE) AS delivered_on,
       CAST(min(doc_date) AS DATE) > CAST(max(expires_at) AS DATE) AS expired
FROM once o LEFT JOIN expiry e ON e.lot_no = o.lot_no
GROUP BY o.lot_no, item_code, company, doc_type, doc_no, customer_code"""

SERIAL_WHEREABOUTS = """
SELECT m.company, m.item_code, m.lot_no, m.serial_no, m.warehouse_code, h.doc_type, h.doc_no, h.customer_code,
       CAST(h.doc_date AS DATE) AS moved_on,
       EXISTS (SELECT 1 FROM stock_lines l WHERE l.company = m.company AND l.internal_type = m.internal_type
                 AND l.internal_no = m.internal_no AND l.line_no = m.line_no AND l.direction = 'E') AS in_stock
FROM lots_serials m JOIN stock_docs h USING (company, internal_type, internal_no)
WHERE m.table_name = 'serial_moves' AND EXISTS (
  SELECT 1 FROM stock_lines l WHERE l.company = m.company AND l.internal_type = m.internal_type
    AND l.internal_no = m.internal_no AND l.line_no = m.line_no)
QUALIFY row_number() OVER (
  PARTITION BY m.company, m.item_code, m.lot_no, m.serial_no
  ORDER BY h.doc_date DESC, h.entered_at DESC, h.doc_id DESC, m.line_no DESC, m.track_id DESC) = 1"""

CUSTOMER_CROSSWALK_HISTORY = """
WITH runs(run_id, seq, as_of) AS (VALUES
  ('r1', 1, TIMESTAMP '2023-06-30 12:00:00'), ('r2', 2, TIMESTAMP '2023-12-31 12:00:00'),
  ('r3', 3, TIMESTAMP '2024-06-30 12:00:00'), ('r4', 4, TIMESTAMP '2024-12-31 12:00:00')),
named AS (
  SELECT run_id, seq, as_of, company, customer_code, legal_name
  FROM runs JOIN customer_names ON valid_from <= as_of
  QUALIFY row_number() OVER (PARTITION BY run_id, company, customer_code ORDER BY valid_from DESC, name_id DESC) = 1),
mapped AS (
  SELECT s.run_id, s.seq, s.as_of, s.customer_code AS source_customer_code,
         max(t.customer_code) AS target_customer_code, CAST(count(DISTINCT t.customer_code) AS INT) AS n_candidates
  FROM named s LEFT JOIN named t
    ON t.run_id = s.run_id AND t.company = 'A' AND rtrim(t.legal_name) = rtrim(s.legal_name)
  WHERE s.company = 'B' GROUP BY ALL)
SELECT m.run_id, m.as_of, m.source_customer_code, m.target_customer_code, m.n_candidates,
       p.run_id IS NOT NULL AND p.target_customer_code IS DISTINCT FROM m.target_customer_code AS changed
FROM mapped m LEFT JOIN mapped p ON p.seq = m.seq - 1 AND p.source_customer_code = m.source_customer_code"""

REMAP_ORDER_ADDRESS = f"""
SELECT DISTINCT o.order_book, o.order_no, o.customer_code, o.address_id,
       (SELECT max(t.address_id) FROM delivery_addresses t
        WHERE t.company = 'A' AND rtrim(t.customer_code) = rtrim(o.customer_code)
          AND rtrim(t.address_code) = rtrim(a.address_code)) AS new_address_id
FROM (SELECT order_book, order_no, customer_code, address_id FROM sales_orders WHERE company = 'A'
      UNION ALL
      SELECT order_book, order_no, customer_code, address_id FROM ({COPY_SALES_ORDERS})) o
JOIN delivery_addresses a ON a.company = 'B' AND a.address_id = o.address_id"""
