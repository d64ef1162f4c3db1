-- Every non-empty field of the well-formed records, read as each of the types.
-- uses: split_records
WITH cells AS (
    SELECT record_id, file_id, file_name, header, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS value
    FROM split_records
    WHERE well_formed
)
SELECT record_id, file_id, file_name, column_no, header[column_no] AS column_name,
       list_position(header, column_name) = column_no AS first_of_name, value,
       if(regexp_full_match(value, '-?\d+'), try_cast(value AS BIGINT), NULL) AS as_bigint,
       if(regexp_full_match(value, '-?\d+(\.\d+)?'), try_cast(value AS DOUBLE), NULL) AS as_double,
       if(regexp_full_match(value, '\d{4}-\d\d-\d\d') AND value >= '0001', try_cast(value AS DATE), NULL) AS as_date,
       if(regexp_full_match(
              value, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?([+-]([01]\d|2[0-3]):[0-5]\d)?'
          ) AND value >= '0001',
          make_timestamp(epoch_us(try_cast(if(value[-6] IN ('+', '-'), value, value || '+00:00') AS TIMESTAMPTZ))),
          NULL) AS as_time
FROM cells
WHERE value <> ''
