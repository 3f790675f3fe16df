WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY recall_number ORDER BY page_id, page_pos) AS rn
    FROM fda_enforcement
), kept AS (
    SELECT *, coalesce(coalesce(
        CASE WHEN regexp_full_match(substr(recall_initiation_date, 1, 10), '\d{8}') THEN CAST(try_strptime(substr(recall_initiation_date, 1, 10), '%Y%m%d') AS DATE) END,
        CASE WHEN regexp_full_match(substr(recall_initiation_date, 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(substr(recall_initiation_date, 1, 10), '%Y-%m-%d') AS DATE) END,
        CASE WHEN regexp_full_match(substr(recall_initiation_date, 1, 10), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(substr(recall_initiation_date, 1, 10), '%m/%d/%Y') AS DATE) END,
        CASE WHEN regexp_full_match(substr(recall_initiation_date, 1, 10), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(substr(recall_initiation_date, 1, 10), '%d/%m/%Y') AS DATE) END),
        coalesce(
        CASE WHEN regexp_full_match(substr(report_date, 1, 10), '\d{8}') THEN CAST(try_strptime(substr(report_date, 1, 10), '%Y%m%d') AS DATE) END,
        CASE WHEN regexp_full_match(substr(report_date, 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') AS DATE) END,
        CASE WHEN regexp_full_match(substr(report_date, 1, 10), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(substr(report_date, 1, 10), '%m/%d/%Y') AS DATE) END,
        CASE WHEN regexp_full_match(substr(report_date, 1, 10), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(substr(report_date, 1, 10), '%d/%m/%Y') AS DATE) END)) AS recall_date
    FROM ranked WHERE rn = 1 AND product_type = 'Food'
), fda AS (
    SELECT *, CAST(year(recall_date) * 10000 + month(recall_date) * 100 + day(recall_date) AS INTEGER) AS date_key
    FROM kept
), place(code, name) AS (
    VALUES
        ('AL', 'Alabama'),
        ('AK', 'Alaska'),
        ('AZ', 'Arizona'),
        ('AR', 'Arkansas'),
        ('CA', 'California'),
        ('CO', 'Colorado'),
        ('CT', 'Connecticut'),
        ('DE', 'Delaware'),
        ('DC', 'District of Columbia'),
        ('FL', 'Florida'),
        ('GA', 'Georgia'),
        ('HI', 'Hawaii'),
        ('ID', 'Idaho'),
        ('IL', 'Illinois'),
        ('IN', 'Indiana'),
        ('IA', 'Iowa'),
        ('KS', 'Kansas'),
        ('KY', 'Kentucky'),
        ('LA', 'Louisiana'),
        ('ME', 'Maine'),
        ('MD', 'Maryland'),
        ('MA', 'Massachusetts'),
        ('MI', 'Michigan'),
        ('MN', 'Minnesota'),
        ('MS', 'Mississippi'),
        ('MO', 'Missouri'),
        ('MT', 'Montana'),
        ('NE', 'Nebraska'),
        ('NV', 'Nevada'),
        ('NH', 'New Hampshire'),
        ('NJ', 'New Jersey'),
        ('NM', 'New Mexico'),
        ('NY', 'New York'),
        ('NC', 'North Carolina'),
        ('ND', 'North Dakota'),
        ('OH', 'Ohio'),
        ('OK', 'Oklahoma'),
        ('OR', 'Oregon'),
        ('PA', 'Pennsylvania'),
        ('PR', 'Puerto Rico'),
        ('RI', 'Rhode Island'),
        ('SC', 'South Carolina'),
        ('SD', 'South Dakota'),
        ('TN', 'Tennessee'),
        ('TX', 'Texas'),
        ('UT', 'Utah'),
        ('VT', 'Vermont'),
        ('VA', 'Virginia'),
        ('WA', 'Washington'),
        ('WV', 'West Virginia'),
        ('WI', 'Wisconsin'),
        ('WY', 'Wyoming')
), cleaned AS (
    -- every character between letters is doubled, so that one can end a name and the next begin another
    SELECT recall_number, date_key, classification,
           regexp_replace(coalesce(distribution_pattern, ''), '([^\pL])', '\1\1', 'g') AS sold,
           coalesce(contains(lower(distribution_pattern), 'nationwide'), false) AS nationwide
    FROM fda
), hit AS (
    SELECT DISTINCT recall_number, replace(unnest(regexp_extract_all(sold,
        '(?:^|[^\pL])((?i:washington)(?:,,)?  DC|(?i:District  of  Columbia|North  Carolina|South  Carolina|Massachusetts|New  Hampshire|West  Virginia|North  Dakota|Pennsylvania|Rhode  Island|South  Dakota|Connecticut|Mississippi|Puerto  Rico|California|New  Jersey|New  Mexico|Washington|Louisiana|Minnesota|Tennessee|Wisconsin|Arkansas|Colorado|Delaware|Illinois|Kentucky|Maryland|Michigan|Missouri|Nebraska|New  York|Oklahoma|Virginia|Alabama|Arizona|Florida|Georgia|Indiana|Montana|Vermont|Wyoming|Alaska|Hawaii|Kansas|Nevada|Oregon|Idaho|Maine|Texas|Iowa|Ohio|Utah)|AL|AK|AZ|AR|CA|CO|CT|DE|DC|FL|GA|HI|ID|IL|IN|IA|KS|KY|LA|ME|MD|MA|MI|MN|MS|MO|MT|NE|NV|NH|NJ|NM|NY|NC|ND|OH|OK|OR|PA|PR|RI|SC|SD|TN|TX|UT|VT|VA|WA|WV|WI|WY)(?:$|[^\pL])', 1)), '  ', ' ') AS hit
    FROM cleaned
), named AS (
    SELECT recall_number, code FROM hit JOIN place
      ON hit = code OR lower(hit) = lower(name) OR (code = 'DC' AND lower(hit) LIKE 'washington%dc')
    UNION
    SELECT recall_number, code FROM cleaned CROSS JOIN place WHERE nationwide AND code <> 'PR'
)
SELECT code AS state, CAST(date_key // 10000 AS INTEGER) AS year, count(*) AS recalls,
       count(*) FILTER (classification = 'Class I') AS class1_recalls, count(*) FILTER (nationwide) AS nationwide_recalls
FROM cleaned LEFT JOIN named USING (recall_number) GROUP BY 1, 2
