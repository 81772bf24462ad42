SELECT message_id, field_no, topic, field_name, declared_type,
       CASE WHEN declared_type IN ('string', 'array', 'object') THEN cell END AS string_value,
       (CASE WHEN declared_type = 'number' THEN cell END)::DOUBLE AS number_value,
       (CASE WHEN declared_type = 'boolean' THEN cell END)::BOOLEAN AS boolean_value
FROM (SELECT *, CASE WHEN @kind(value) = declared_type THEN value ->> '$' END AS cell FROM declared_fields)
