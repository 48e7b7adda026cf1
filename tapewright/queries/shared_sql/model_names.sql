SELECT unnest(['borrowers', 'collateral', 'delinquency', 'documents', 'loan_master', 'payments'])
    || '_cleansed' AS model
