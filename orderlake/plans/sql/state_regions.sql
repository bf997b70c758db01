-- The region of each of the 27 states.
SELECT unnest(string_split(states, ' ')) AS customer_state, regiao
FROM (VALUES
    ('Norte', 'AM RR AP PA TO RO AC'),
    ('Nordeste', 'MA PI CE RN PE PB SE AL BA'),
    ('Centro-Oeste', 'MT MS GO DF'),
    ('Sudeste', 'SP RJ ES MG'),
    ('Sul', 'PR RS SC')
) regions(regiao, states)
