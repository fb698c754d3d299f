-- Newest registered contract per subject.
SELECT subject, arg_max_null(schema_id, version) AS schema_id, max(version) AS version,
       arg_max_null(registered_at, version) AS registered_at, arg_max_null(schema_json, version) AS schema_json
FROM contract_registry GROUP BY subject
