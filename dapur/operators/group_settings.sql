-- Settings labelled with their settings-page group.
SELECT setting_key, setting_value, setting_type,
       CASE WHEN starts_with(setting_key, 'bank_') THEN 'bank_accounts'
            WHEN starts_with(setting_key, 'ewallet_') THEN 'e_wallets'
            WHEN starts_with(setting_key, 'receipt_') THEN 'receipt'
            WHEN setting_key IN ('tax_rate', 'service_charge_rate', 'currency') THEN 'financial'
            ELSE 'general' END AS group_name
FROM pos_settings
