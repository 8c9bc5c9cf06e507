-- The document facts of February 2024.
-- uses: load_document_facts
SELECT * FROM load_document_facts WHERE date BETWEEN '2024-02-01' AND '2024-02-29'
