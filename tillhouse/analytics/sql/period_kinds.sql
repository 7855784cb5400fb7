SELECT unnest(['day', 'week', 'month', 'quarter', 'year']) AS period_kind
