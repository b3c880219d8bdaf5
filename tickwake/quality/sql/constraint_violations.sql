-- Every constrained value as a row of its own, checked against a list of the rules.
WITH cells AS (
    SELECT 'companies' AS table_name, id, unnest(map_entries(MAP {
        'id': id::TEXT, 'ticker': ticker, 'name': name, 'sector': sector, 'exchange': exchange
    }), recursive := true) FROM companies
    UNION ALL SELECT 'guidance_events', id, unnest(map_entries(MAP {
        'id': id::TEXT, 'company_id': company_id::TEXT,
        'announcement_date': announcement_date::TEXT, 'source_type': source_type
    }), recursive := true) FROM guidance_events
    UNION ALL SELECT 'guidance_metrics', id, unnest(map_entries(MAP {
        'id': id::TEXT, 'event_id': event_id::TEXT, 'metric_type': metric_type,
        'revision_type': revision_type, 'unit': unit
    }), recursive := true) FROM guidance_metrics
    UNION ALL SELECT 'source_documents', id, unnest(map_entries(MAP {
        'id': id::TEXT, 'event_id': event_id::TEXT, 'doc_type': doc_type
    }), recursive := true) FROM source_documents
    UNION ALL SELECT 'price_history', id, unnest(map_entries(MAP {
        'id': id::TEXT, 'company_id': company_id::TEXT,
        'trade_date': trade_date::TEXT, 'close': close::TEXT
    }), recursive := true) FROM price_history
    UNION ALL SELECT 'benchmark_history', id, unnest(map_entries(MAP {
        'id': id::TEXT, 'index_name': index_name,
        'trade_date': trade_date::TEXT, 'close': close::TEXT
    }), recursive := true) FROM benchmark_history
), broken AS (
    SELECT *, 'not_null' AS rule FROM cells
    WHERE value IS NULL
      AND key NOT IN ('sector', 'exchange', 'source_type', 'revision_type', 'unit', 'doc_type')
    UNION ALL SELECT *, 'unique' FROM cells
    WHERE key IN ('id', 'ticker')
    QUALIFY count(value) OVER (PARTITION BY table_name, key, value) > 1
    UNION ALL SELECT *, 'foreign_key' FROM cells
    WHERE value IS NOT NULL AND (
        key = 'company_id' AND NOT EXISTS (FROM companies p WHERE p.id::TEXT = value)
        OR key = 'event_id' AND NOT EXISTS (FROM guidance_events p WHERE p.id::TEXT = value)
    )
    UNION ALL SELECT *, 'category' FROM cells
    WHERE key = 'source_type'
          AND value NOT IN ('earnings_call', 'press_release', '8-K', 'investor_day', 'other')
       OR key = 'metric_type' AND value NOT IN ('revenue', 'eps', 'operating_margin')
       OR key = 'revision_type'
          AND value NOT IN ('raised', 'lowered', 'reaffirmed', 'initiated', 'withdrawn')
    UNION ALL SELECT *, 'length' FROM cells
    WHERE length(value) > MAP {
        'ticker': 10, 'name': 200, 'sector': 100, 'exchange': 20,
        'unit': 20, 'doc_type': 50, 'index_name': 20
    }[key]
)
SELECT table_name, id AS row_id, key AS column_name, rule FROM broken
UNION ALL SELECT 'price_history', id, 'trade_date', 'repeated_bar' FROM price_history
QUALIFY id < max(id) OVER (PARTITION BY company_id, trade_date)
UNION ALL SELECT 'benchmark_history', id, 'trade_date', 'repeated_bar' FROM benchmark_history
QUALIFY id < max(id) OVER (PARTITION BY index_name, trade_date)
