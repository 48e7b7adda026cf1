"""Raw loan table schemas. Columns are stored as strings; this module defines their target types."""

LOAD_TIME = "ingestion_timestamp"
LOAN_ID = "loan_id"

LOANS = "loan_master_data"
BORROWERS = "borrowers_data"
CO_BORROWERS = "co_borrowers_data"
COLLATERAL = "collateral_details"
DELINQUENCY = "delinquency_status"
PAYMENTS = "payment_history"
DOCUMENTS = "loan_documents"

# Each raw table's string columns, in order, with their target types. LOAD_TIME is appended last.
RAW_TABLES: dict[str, dict[str, str]] = {
    LOANS: {
        "loan_id": "INT",
        "loan_type": "STRING",
        "loan_amount": "DECIMAL(18,2)",
        "remaining_balance": "DECIMAL(18,2)",
        "interest_rate": "DOUBLE",
        "origination_date": "DATE",
        "maturity_date": "DATE",
        "payment_frequency": "STRING",
        "loan_status": "STRING",
    },
    BORROWERS: {
        "borrower_id": "UUID",
        "co_borrower_id": "UUID",
        "loan_id": "INT",
        "first_name": "STRING",
        "last_name": "STRING",
        "ssn": "STRING",
        "dob": "DATE",
        "email": "STRING",
        "phone_number": "STRING",
        "address": "STRING",
        "income": "DECIMAL(9,2)",
        "credit_score": "INT",
        "relationship_to_borrower": "STRING",
    },
    CO_BORROWERS: {
        "co_borrower_id": "UUID",
        "loan_id": "INT",
        "first_name": "STRING",
        "last_name": "STRING",
        "relationship_to_borrower": "STRING",
    },
    COLLATERAL: {
        "loan_id": "INT",
        "collateral_type": "STRING",
        "collateral_value": "DECIMAL(10,2)",
        "vin_or_property_id": "STRING",
    },
    DELINQUENCY: {
        "loan_id": "INT",
        "delinquency_status": "INT",
        "last_reported_date": "DATE",
    },
    PAYMENTS: {
        "loan_id": "INT",
        "payment_date": "DATE",
        "payment_amount": "DECIMAL(18,2)",
    },
    DOCUMENTS: {"loan_id": "INT", "document_type": "STRING", "document_link": "STRING"},
}

ACCOUNTS = "servicer_accounts"
AGENTS = "servicer_agents"
FEES = "servicer_fees"

# Servicer tables are ingested the same way, but are read only by source-to-target mappings.
SERVICER_TABLES: dict[str, dict[str, str]] = {
    ACCOUNTS: {
        "account_no": "STRING",
        "loan_id": "INT",
        "agent_id": "UUID",
        "boarded_on": "DATE",
        "boarded_balance": "DECIMAL(18,2)",
        "service_tier": "STRING",
    },
    AGENTS: {
        "agent_id": "UUID",
        "first_name": "STRING",
        "last_name": "STRING",
        "servicer_code": "STRING",
        "team": "STRING",
        "channel": "STRING",
        "fax_number": "STRING",
    },
    FEES: {
        "account_no": "STRING",
        "charged_on": "DATE",
        "fee_kind": "STRING",
        "fee_amount": "DECIMAL(18,2)",
        "channel": "STRING",
    },
}


def raw_schema(table: str) -> str:
    """Return a raw table's storage schema as a DDL string."""
    string_columns = [
        f"{column} STRING" for column in (RAW_TABLES | SERVICER_TABLES)[table]
    ]
    return ", ".join([*string_columns, f"{LOAD_TIME} TIMESTAMP"])
