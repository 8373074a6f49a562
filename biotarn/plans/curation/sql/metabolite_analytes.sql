SELECT file_path AS dataset_filename, row_no, cell['CHEM_ID'] AS chem_id, cell['LIB_ID'] AS lib_id,
       cell['COMP_ID'] AS comp_id, cell['CHRO_LIB_ENTRY_ID'] AS chro_lib_entry_id,
       cell['SUPER_PATHWAY'] AS super_pathway, cell['SUB_PATHWAY'] AS sub_pathway,
       cell['PATHWAY_SORTORDER'] AS pathway_sortorder, cell['TYPE'] AS type, cell['INCHIKEY'] AS inchikey,
       cell['SMILES'] AS smiles, cell['CHEMICAL_NAME'] AS chemical_name, cell['PLOT_NAME'] AS plot_name,
       cell['CAS'] AS cas, cell['CHEMSPIDER'] AS chemspider, cell['HMDB'] AS hmdb, cell['KEGG'] AS kegg,
       cell['PUBCHEM'] AS pubchem, cell['PLATFORM'] AS platform
FROM sheet_records
WHERE sheet = 'Chemical Annotation'
    AND file_path IN (SELECT bronze_path FROM listed_datasets WHERE source = 'metabolon')
